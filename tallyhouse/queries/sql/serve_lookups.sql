WITH dated AS (SELECT *, $order_day AS day FROM stored_orders),
found AS (
    SELECT 'week' AS lookup, * FROM dated WHERE day > (SELECT max(day) - 7 FROM dated)
    UNION ALL
    SELECT 'customer', * FROM dated
    WHERE customer_id = (SELECT customer_id FROM stored_orders ORDER BY order_ts DESC, order_id DESC LIMIT 1)
)
SELECT lookup, order_id, NULL::INT AS line_no, customer_id, order_ts, NULL::VARCHAR AS sku,
       total_amount::DECIMAL(38, 2) AS amount
FROM found
UNION ALL
SELECT 'sku', order_id, line_no, NULL, NULL, sku, ($line_value)::DECIMAL(38, 2)
FROM stored_order_items
WHERE sku = (SELECT sku FROM stored_order_items ORDER BY order_id DESC, line_no DESC LIMIT 1)
