WITH differing AS (SELECT $order_columns FROM ($stream_upsert_orders) EXCEPT FROM stored_orders)
SELECT *, IF(order_id IN (SELECT order_id FROM stored_orders), 'updated', 'inserted') AS change FROM differing
UNION ALL SELECT *, 'unchanged' FROM stored_orders ANTI JOIN differing USING (order_id)
