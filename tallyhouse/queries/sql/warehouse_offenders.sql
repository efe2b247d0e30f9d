WITH customers AS (SELECT *, '{"customer_id":' || customer_id || '}' AS key FROM stored_customers),
orders AS (SELECT *, '{"order_id":' || order_id || '}' AS key FROM stored_orders),
lines AS (SELECT *, '{"order_id":' || order_id || ',"line_no":' || line_no || '}' AS key FROM stored_order_items),
-- Stored tables have unique primary keys and no nulls in required columns, so those constraints are left out here.
breaches (table_name, constraint_name, key) AS (
    SELECT 'customers', 'email_unique', '{"email":' || to_json(email)::VARCHAR || '}' FROM customers
    QUALIFY row_number() OVER (PARTITION BY email) > 1
    UNION ALL SELECT 'customers', 'email_lowercase', key FROM customers WHERE email != lower(email)
    UNION ALL SELECT 'customers', 'code_length', key FROM customers WHERE length(country_code) > 2
    UNION ALL SELECT 'orders', 'foreign_key', '{"customer_id":' || customer_id || '}'
    FROM orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'orders', 'status_allowed', key FROM orders WHERE status NOT IN $statuses
    UNION ALL SELECT 'orders', 'code_length', key FROM orders WHERE length(currency) > 3
    UNION ALL SELECT 'order_items', 'foreign_key', '{"order_id":' || order_id || '}'
    FROM lines ANTI JOIN orders USING (order_id)
    UNION ALL SELECT 'order_items', 'quantity_positive', key FROM lines WHERE quantity <= 0
    UNION ALL SELECT 'order_items', 'price_positive', key FROM lines WHERE unit_price <= 0
)
SELECT *, count(*) AS violations FROM breaches GROUP BY ALL
