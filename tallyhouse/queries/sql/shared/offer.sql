$cascade,
offered AS (
    SELECT 'customers' AS table_name, count(*) AS n, NULL::DECIMAL(38, 2) AS amount FROM customers
    UNION ALL SELECT 'orders', count(*), coalesce(sum(total_amount), 0) FROM orders
    UNION ALL SELECT 'order_items', count(*), coalesce(sum($line_value), 0) FROM order_items
    UNION ALL SELECT 'quarantine_customers', count(reason), NULL FROM judged_customers
    UNION ALL SELECT 'quarantine_orders', count(reason), NULL FROM judged_orders
    UNION ALL SELECT 'quarantine_order_items', count(reason), NULL FROM judged_items
),
offer AS (SELECT *, (SELECT max(violations) = 0 FROM ($violations)) AS sound FROM offered)
