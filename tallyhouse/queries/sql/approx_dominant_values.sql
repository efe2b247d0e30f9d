WITH cells AS (
    SELECT 'email' AS field, email AS value FROM raw_customers
    UNION ALL SELECT 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'sku', sku FROM raw_order_items
)
SELECT field, value, count(*) AS estimated_rows
FROM cells
WHERE value IS NOT NULL
GROUP BY field, value
QUALIFY estimated_rows * 100 >= sum(estimated_rows) OVER (PARTITION BY field)
