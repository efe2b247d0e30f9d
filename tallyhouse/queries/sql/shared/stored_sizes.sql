SELECT 'customers' AS table_name, count(*) AS n, NULL::DECIMAL(38, 2) AS amount FROM stored_customers
UNION ALL SELECT 'orders', count(*), coalesce(sum(total_amount), 0) FROM stored_orders
UNION ALL SELECT 'order_items', count(*), coalesce(sum($line_value), 0) FROM stored_order_items
UNION ALL SELECT 'quarantine_customers', count(*), NULL FROM quarantine_customers
UNION ALL SELECT 'quarantine_orders', count(*), NULL FROM quarantine_orders
UNION ALL SELECT 'quarantine_order_items', count(*), NULL FROM quarantine_order_items
