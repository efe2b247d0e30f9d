-- Each table gets one extra row of nulls, which is subtracted again, so that an empty table is profiled too.
WITH customers AS (FROM raw_customers UNION ALL BY NAME SELECT NULL AS customer_id),
orders AS (FROM raw_orders UNION ALL BY NAME SELECT NULL AS order_id),
order_items AS (FROM raw_order_items UNION ALL BY NAME SELECT NULL AS order_id),
cells AS (
    SELECT 'customers' AS entity, * FROM customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
weighed AS (
    SELECT *, trim(cell, $white_space) AS stripped, count(cell) OVER (PARTITION BY entity, column_name, cell) AS copies
    FROM cells
)
SELECT entity, column_name, count(*) - 1 AS row_count, row_count - count(cell) AS null_count,
       count(*) FILTER (stripped = '') AS blank_count,
       count(*) FILTER (stripped != '' AND stripped != cell) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM weighed
GROUP BY entity, column_name
