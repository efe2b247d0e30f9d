WITH sums AS (
    SELECT order_id, total_amount, count(line_no) AS line_count, coalesce(sum($line_value), 0) AS line_total
    FROM stored_orders FULL JOIN stored_order_items USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN total_amount IS NULL THEN 'no_order' WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount != line_total THEN 'mismatch' END AS finding,
       total_amount, line_count, line_total, coalesce(total_amount, 0) - line_total AS difference
FROM sums
WHERE finding IS NOT NULL
