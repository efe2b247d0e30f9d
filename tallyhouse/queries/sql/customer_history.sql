WITH states AS (
    SELECT customer_id, email, country_code, is_active, NULL::TIMESTAMPTZ AS valid_from FROM stored_customers
    UNION ALL
    SELECT customer_id, email, country_code, is_active, sent_at
    FROM ($customer_messages)
    WHERE usable
    QUALIFY message_id = max(message_id) OVER (PARTITION BY customer_id, sent_at)
),
versions AS (
    FROM states
    QUALIFY [email, country_code, is_active::VARCHAR] IS DISTINCT FROM
            lag([email, country_code, is_active::VARCHAR]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time::INTEGER AS version_no, email, country_code, is_active, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
