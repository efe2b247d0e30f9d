SELECT customer_id, sum(total_amount) AS lifetime_spend, count(*) AS order_count,
       rank() OVER downward AS spend_rank, sum(lifetime_spend) OVER downward AS cumulative_spend
FROM stored_orders SEMI JOIN stored_customers USING (customer_id)
GROUP BY customer_id
WINDOW downward AS (ORDER BY lifetime_spend DESC)
