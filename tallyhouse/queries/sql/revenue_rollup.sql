WITH placed AS (
    SELECT *, date_trunc('month', $order_day)::DATE AS month_start
    FROM stored_orders LEFT JOIN stored_customers USING (customer_id)
)
SELECT CASE grouping(month_start, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'month' ELSE 'currency' END AS level,
       currency, month_start, country_code, count(*) AS orders_count, count(DISTINCT customer_id) AS buyers,
       sum(total_amount) AS gross_revenue, sum(IF(status IN ('cancelled', 'refunded'), 0, total_amount)) AS net_revenue
FROM placed
GROUP BY currency, ROLLUP (month_start, country_code)
