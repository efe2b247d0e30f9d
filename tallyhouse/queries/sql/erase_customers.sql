WITH request AS (
    SELECT customer_id, nullif(lower(trim(email, $white_space)), '') AS email FROM stored_customers WHERE NOT is_active
),
number_texts AS (
    SELECT customer_id AS text FROM quarantine_customers
    UNION SELECT unnest([customer_id, order_id]) FROM quarantine_orders
    UNION SELECT order_id FROM quarantine_order_items
),
ids AS (SELECT text, id FROM ($number_readings)),
orders AS (
    SELECT *, (customer_id IN (SELECT customer_id FROM request)) IS TRUE AS erased
    FROM (
        SELECT 'orders' AS table_name, order_id, customer_id, total_amount FROM stored_orders
        UNION ALL
        SELECT 'quarantine_orders', own.id, buyer.id, NULL
        FROM quarantine_orders LEFT JOIN ids own ON own.text = order_id LEFT JOIN ids buyer ON buyer.text = customer_id
    )
),
vanishing AS (
    SELECT order_id FROM orders WHERE erased EXCEPT SELECT order_id FROM orders WHERE table_name = 'orders' AND NOT erased
),
removed AS (
    SELECT table_name, total_amount::DECIMAL(38, 2) AS worth FROM orders WHERE erased
    UNION ALL SELECT 'customers', NULL FROM request
    UNION ALL SELECT 'order_items', $line_value FROM stored_order_items WHERE order_id IN (FROM vanishing)
    UNION ALL
    SELECT 'quarantine_order_items', NULL FROM quarantine_order_items JOIN ids ON text = order_id WHERE id IN (FROM vanishing)
    UNION ALL
    SELECT 'quarantine_customers', NULL FROM quarantine_customers LEFT JOIN ids ON text = customer_id
    WHERE id IN (SELECT customer_id FROM request) OR lower(trim(email, $white_space)) IN (SELECT email FROM request)
)
SELECT stored.table_name, n AS rows_before, count(removed.table_name) AS rows_removed, n - rows_removed AS rows_after,
       (amount - coalesce(sum(worth), 0))::DECIMAL(38, 2) AS amount_after
FROM ($stored_sizes) stored LEFT JOIN removed ON stored.table_name = removed.table_name
GROUP BY stored.table_name, n, amount
