WITH messages AS (
    SELECT DISTINCT message_id, sent_at, order_id, lower(trim(status, $white_space)) AS to_status FROM order_feed
),
entries AS (
    FROM messages
    WHERE order_id IS NOT NULL AND to_status IN $statuses
    QUALIFY to_status IS DISTINCT FROM lag(to_status) OVER (PARTITION BY order_id ORDER BY sent_at, message_id)
),
moves AS (
    SELECT lag(to_status) OVER in_time AS from_status, to_status,
           epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER in_time AS micros
    FROM entries
    WINDOW in_time AS (PARTITION BY order_id ORDER BY sent_at, message_id)
)
SELECT from_status, to_status, count(*) AS change_count, sum(micros)::DOUBLE / count(*) / 3600000000 AS mean_hours,
       max(micros) / 3600000000 AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
