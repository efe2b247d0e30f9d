-- The rows of customer_records, converted, each with the record itself as raw and the row rule it fails first.
WITH number_texts AS (SELECT customer_id::VARCHAR AS text FROM customer_records),
time_texts AS (SELECT signup_date AS text FROM customer_records),
typed AS (
    SELECT ids.id AS customer_id, lower(trim(r.email, $white_space)) AS email, r.full_name, times.day AS signup_date,
           nullif(upper(trim(r.country_code, $white_space)), '') AS country_code,
           coalesce(lower(trim(r.is_active, $white_space)) NOT IN ('false', '0'), true) AS is_active, r AS raw
    FROM customer_records r
    LEFT JOIN ($number_readings) ids ON ids.text = r.customer_id::VARCHAR
    LEFT JOIN ($time_readings) times ON times.text = r.signup_date
)
SELECT *,
       CASE WHEN (regexp_full_match(email, '[^@]+@[^@]+\.[^@]+') AND translate(email, $white_space, '') = email)
                 IS NOT TRUE THEN 'invalid_email_format'
            WHEN signup_date IS NULL THEN 'invalid_signup_date'
       END AS row_fault
FROM typed
