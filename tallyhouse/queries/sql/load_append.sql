WITH $offer,
first_run AS (
    SELECT table_name, stored.n AS rows_before, offer.n AS rows_offered,
           sound AND NOT EXISTS (FROM customers JOIN stored_customers USING (customer_id))
                 AND NOT EXISTS (FROM customers JOIN stored_customers USING (email))
                 AND NOT EXISTS (FROM orders JOIN stored_orders USING (order_id))
                 AND NOT EXISTS (FROM order_items JOIN stored_order_items USING (order_id, line_no)) AS committed
    FROM offer JOIN ($stored_sizes) stored USING (table_name)
),
runs AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, table_name, rows_before + IF(committed, rows_offered, 0), rows_offered, NOT EXISTS (FROM customers)
    FROM first_run
)
SELECT run_no, table_name, rows_before, rows_offered, rows_before + IF(committed, rows_offered, 0) AS rows_after, committed
FROM runs
