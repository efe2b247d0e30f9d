-- The rows of order_records, converted and judged against the table customers.
WITH number_texts AS (SELECT unnest([order_id::VARCHAR, customer_id::VARCHAR, total_amount]) AS text FROM order_records),
time_texts AS (SELECT order_ts AS text FROM order_records),
readings AS ($number_readings),
typed AS (
    SELECT own.id AS order_id, buyer.id AS customer_id, times.instant AS order_ts,
           lower(trim(r.status, $white_space)) AS status, amount.total AS total_amount,
           coalesce(upper(trim(r.currency, $white_space)), 'ZAR') AS currency, amount.number AS exact_total, r AS raw
    FROM order_records r
    LEFT JOIN readings own ON own.text = r.order_id::VARCHAR
    LEFT JOIN readings buyer ON buyer.text = r.customer_id::VARCHAR
    LEFT JOIN readings amount ON amount.text = r.total_amount
    LEFT JOIN ($time_readings) times ON times.text = r.order_ts
),
flagged AS (
    SELECT *, order_ts IS NULL AS bad_ts, (status IN $statuses) IS NOT TRUE AS bad_status,
           (customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE AS bad_customer,
           (exact_total >= 0) IS NOT TRUE AS bad_total
    FROM typed
)
SELECT *,
       CASE WHEN bad_ts THEN 'invalid_order_ts' WHEN bad_status THEN 'invalid_status'
            WHEN bad_customer THEN 'missing_customer_fk' WHEN bad_total THEN 'invalid_total_amount' END AS reason,
       reason IS NULL AND order_id IS NOT NULL AND total_amount IS NOT NULL AND length(currency) <= 3 AS usable
FROM flagged
