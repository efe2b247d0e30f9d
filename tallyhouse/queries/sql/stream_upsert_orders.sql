SELECT $order_columns, sent_at AS last_sent_at, count(*) OVER (PARTITION BY order_id) AS version_count
FROM ($order_messages)
WHERE usable
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
