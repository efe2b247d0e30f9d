WITH emails AS (
    SELECT *, lower(trim(email, $white_space)) AS new_value,
           regexp_full_match(new_value, '[^@]+@[^@]+\.[^@]+') AND translate(new_value, $white_space, '') = new_value AS sound
    FROM stored_customers
),
customers AS (
    SELECT *, CASE WHEN NOT sound THEN 'invalid_email_format'
                   WHEN row_number() OVER (PARTITION BY new_value ORDER BY signup_date, customer_id) > 1
                   THEN 'duplicate_email' END AS reason
    FROM emails
),
orders AS (
    SELECT *, lower(trim(status, $white_space)) AS new_value,
           CASE WHEN new_value NOT IN $statuses THEN 'invalid_status'
                WHEN customer_id NOT IN (SELECT customer_id FROM customers c WHERE c.reason IS NULL)
                THEN 'missing_customer_fk'
                WHEN total_amount < 0 THEN 'invalid_total_amount' END AS reason
    FROM stored_orders
),
judged (entity, record_id, line_no, reason, new_value) AS (
    SELECT 'customers', customer_id, NULL::INT, reason, nullif(new_value, email) FROM customers
    UNION ALL SELECT 'orders', order_id, NULL, reason, nullif(new_value, status) FROM orders
    UNION ALL
    SELECT 'order_items', order_id, line_no,
           CASE WHEN quantity <= 0 THEN 'non_positive_quantity'
                WHEN unit_price <= 0 THEN 'non_positive_unit_price'
                WHEN order_id NOT IN (SELECT order_id FROM orders WHERE reason IS NULL) THEN 'missing_order_fk' END,
           NULL
    FROM stored_order_items
)
SELECT entity, record_id, line_no, coalesce(reason, 'normalised') AS action, IF(reason IS NULL, new_value, NULL) AS new_value
FROM judged
WHERE reason IS NOT NULL OR judged.new_value IS NOT NULL
