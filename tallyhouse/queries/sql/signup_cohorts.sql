WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stored_customers
)
SELECT cohort_month, date_diff('month', cohort_month, $order_day)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(*) AS orders_count, sum(total_amount) AS revenue,
       buyers / cohort_size AS retention
FROM stored_orders JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
