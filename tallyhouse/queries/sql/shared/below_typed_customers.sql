judged_customers AS ($judged_customers),
customers AS (SELECT $customer_columns FROM judged_customers WHERE reason IS NULL),
order_records AS (FROM raw_orders),
judged_orders AS ($judged_orders),
orders AS (SELECT $order_columns FROM judged_orders WHERE reason IS NULL),
item_records AS (FROM raw_order_items),
judged_items AS ($judged_items),
order_items AS (SELECT * EXCLUDE (raw, reason) FROM judged_items WHERE reason IS NULL),
outcomes AS (
    SELECT 'customers' AS entity, reason FROM judged_customers
    UNION ALL SELECT 'orders', reason FROM judged_orders
    UNION ALL SELECT 'order_items', reason FROM judged_items
)
