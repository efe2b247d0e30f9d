WITH time_texts AS (SELECT order_id, order_ts AS text FROM raw_orders)
SELECT order_id, text AS raw_text, instant AS parsed_ts, timezone('UTC', instant)::DATE AS utc_date
FROM time_texts LEFT JOIN ($time_readings) USING (text)
