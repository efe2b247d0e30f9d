SELECT sku, sum(quantity)::BIGINT AS units_sold
FROM stored_order_items
GROUP BY sku
QUALIFY rank() OVER (ORDER BY units_sold DESC) = 1
