SELECT sku, category, sum($line_value) AS revenue, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT order_id) AS order_count, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY units_sold DESC) AS units_rank
FROM stored_order_items
GROUP BY sku, category
