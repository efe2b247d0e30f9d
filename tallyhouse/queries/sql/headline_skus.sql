SELECT * FROM ($sku_ranks) ORDER BY revenue DESC, sku, category LIMIT 5
