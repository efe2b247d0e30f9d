WITH customer_records AS (SELECT DISTINCT * FROM customer_feed)
SELECT *, raw.message_id AS message_id, raw.sent_at AS sent_at,
       row_fault IS NULL AND customer_id IS NOT NULL AND full_name IS NOT NULL
           AND coalesce(length(country_code), 0) <= 2 AS usable
FROM ($typed_customers)
