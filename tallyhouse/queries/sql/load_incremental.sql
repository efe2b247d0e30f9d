WITH messages AS (SELECT *, date_trunc('week', timezone('UTC', sent_at))::DATE AS week_start FROM ($order_messages)),
added AS (
    SELECT message_id, total_amount AS added
    FROM messages ANTI JOIN stored_orders USING (order_id)
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY week_start, sent_at DESC, message_id DESC) = 1
)
SELECT week_start, count(*) AS messages_read, count(added) AS orders_added, coalesce(sum(added), 0) AS revenue_added,
       (SELECT count(*) FROM stored_orders) + sum(orders_added) OVER (ORDER BY week_start)::BIGINT AS table_rows,
       max(sent_at) AS last_loaded_at
FROM messages LEFT JOIN added USING (message_id)
GROUP BY week_start
