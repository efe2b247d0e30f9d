WITH held AS (
    SELECT 'customers' AS entity, [trim(customer_id, ' ')] AS key FROM quarantine_customers
    UNION ALL SELECT 'orders', [trim(order_id, ' ')] FROM quarantine_orders
    UNION ALL SELECT 'order_items', [trim(order_id, ' '), trim(line_no, ' ')] FROM quarantine_order_items
),
stored AS (
    SELECT 'customers' AS entity, [customer_id::VARCHAR] AS key, true AS found FROM stored_customers
    UNION ALL SELECT 'orders', [order_id::VARCHAR], true FROM stored_orders
    UNION ALL SELECT 'order_items', [order_id::VARCHAR, line_no::VARCHAR], true FROM stored_order_items
)
SELECT entity, count(*) AS quarantined_rows, count(found) AS rows_stored_since,
       count(DISTINCT key) FILTER (found IS NULL) AS keys_still_missing
FROM held LEFT JOIN stored USING (entity, key)
GROUP BY entity
