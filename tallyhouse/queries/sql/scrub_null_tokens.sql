WITH scrubbed AS (
    SELECT [order_id, line_no, sku, quantity, unit_price, category] AS before,
           [IF(lower(cell) IN ('nan', 'nat', 'none', '<na>'), NULL, cell) FOR cell IN before] AS cells
    FROM raw_order_items
)
SELECT cells[1] AS order_id, cells[2] AS line_no, cells[3] AS sku, cells[4] AS quantity, cells[5] AS unit_price,
       cells[6] AS category, (list_count(before) - list_count(cells))::INTEGER AS scrubbed
FROM scrubbed
