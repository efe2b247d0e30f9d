WITH members AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS baskets FROM stored_order_items GROUP BY order_id, sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, a.baskets AS orders_a, b.baskets AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM members a JOIN members b USING (order_id)
WHERE a.sku < b.sku
GROUP BY sku_a, sku_b, orders_a, orders_b
HAVING orders_both >= 3
