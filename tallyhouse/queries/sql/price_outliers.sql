WITH priced AS (FROM stored_order_items WHERE unit_price > 0),
medians AS (SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY sku)
SELECT order_id, line_no, sku, unit_price, median_price
FROM priced JOIN medians USING (sku)
WHERE unit_price >= 5 * median_price OR 5 * unit_price <= median_price
