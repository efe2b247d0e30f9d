SELECT message_id, order_id, coalesce(reason, 'clean') AS outcome,
       IF(reason IS NULL, order_ts, NULL) AS order_ts, IF(reason IS NULL, status, NULL) AS status,
       IF(reason IS NULL, total_amount, NULL) AS total_amount, IF(reason IS NULL, currency, NULL) AS currency
FROM ($order_messages)
