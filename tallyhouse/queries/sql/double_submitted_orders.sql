WITH neighbours AS (
    SELECT *, lag(order_id) OVER alike AS previous_order_id, epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER alike AS gap
    FROM stored_orders
    WINDOW alike AS (PARTITION BY customer_id, total_amount, currency ORDER BY order_ts, order_id)
)
SELECT order_id, previous_order_id, customer_id, total_amount, gap // 1000000 AS gap_seconds
FROM neighbours
WHERE gap <= 60000000
