SELECT country_code, category, sku, sum($line_value) AS revenue, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT customer_id) AS buyers,
       rank() OVER (PARTITION BY country_code, category ORDER BY revenue DESC) AS revenue_rank
FROM stored_order_items JOIN stored_orders USING (order_id) JOIN stored_customers USING (customer_id)
GROUP BY country_code, category, sku
QUALIFY revenue_rank <= 3
