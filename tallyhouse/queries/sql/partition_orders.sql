SELECT strftime($order_day, '%Y-%m') AS order_month, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(order_ts) AS first_ts, max(order_ts) AS last_ts, sum(total_amount) AS total_revenue
FROM stored_orders
GROUP BY order_month
