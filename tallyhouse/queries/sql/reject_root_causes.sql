WITH $cascade,
customer_faults AS (SELECT customer_id, min(reason) AS fault FROM judged_customers GROUP BY customer_id),
order_faults AS (
    SELECT order_id, min(reason) AS order_fault,
           min(IF(customer_id IS NULL, 'no_id', coalesce(fault, 'absent')))
               FILTER (reason = 'missing_customer_fk') AS customer_fault
    FROM judged_orders LEFT JOIN customer_faults USING (customer_id)
    GROUP BY order_id
)
SELECT IF(order_id IS NULL, 'no_id', coalesce(order_fault, 'absent')) AS order_cause,
       IF(order_fault = 'missing_customer_fk', customer_fault, NULL) AS customer_cause,
       count(*) AS line_count, coalesce(sum($line_value), 0) AS line_value
FROM judged_items LEFT JOIN order_faults USING (order_id)
WHERE reason = 'missing_order_fk'
GROUP BY ALL
