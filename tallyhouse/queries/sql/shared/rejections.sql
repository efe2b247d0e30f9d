SELECT 'customers' AS entity, quarantine_reason, ingested_at FROM quarantine_customers
UNION ALL SELECT 'orders', quarantine_reason, ingested_at FROM quarantine_orders
UNION ALL SELECT 'order_items', quarantine_reason, ingested_at FROM quarantine_order_items
