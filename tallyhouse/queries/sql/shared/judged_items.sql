-- The rows of item_records, converted and judged against the table orders.
WITH number_texts AS (SELECT unnest([order_id, line_no, quantity, unit_price]) AS text FROM item_records),
readings AS ($number_readings)
SELECT parent.id AS order_id, try_cast(line.id AS INTEGER) AS line_no, r.sku, units.quantity,
       each_unit.price AS unit_price, r.category, r AS raw,
       CASE WHEN (units.number > 0) IS NOT TRUE THEN 'non_positive_quantity'
            WHEN (each_unit.number > 0) IS NOT TRUE THEN 'non_positive_unit_price'
            WHEN (parent.id IN (SELECT order_id FROM orders)) IS NOT TRUE THEN 'missing_order_fk' END AS reason
FROM item_records r
LEFT JOIN readings parent ON parent.text = r.order_id
LEFT JOIN readings line ON line.text = r.line_no
LEFT JOIN readings units ON units.text = r.quantity
LEFT JOIN readings each_unit ON each_unit.text = r.unit_price
