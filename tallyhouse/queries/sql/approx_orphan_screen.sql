WITH $cascade
SELECT order_id, count(*) AS line_count
FROM judged_items ANTI JOIN judged_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
