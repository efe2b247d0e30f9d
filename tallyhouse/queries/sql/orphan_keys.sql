WITH $cascade,
dangling AS (
    SELECT 'orders' AS entity, customer_id AS parent_id, customer_id IN (SELECT customer_id FROM judged_customers) AS sent
    FROM judged_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', order_id, order_id IN (SELECT order_id FROM judged_orders)
    FROM judged_items ANTI JOIN orders USING (order_id)
)
SELECT entity, parent_id, count(*) AS child_rows,
       CASE WHEN parent_id IS NULL THEN 'no_id' WHEN sent THEN 'rejected' ELSE 'absent' END AS parent_state
FROM dangling
GROUP BY ALL
