WITH customers AS (FROM stored_customers), order_records AS (SELECT DISTINCT * FROM order_feed)
SELECT *, raw.message_id AS message_id, raw.sent_at AS sent_at FROM ($judged_orders)
