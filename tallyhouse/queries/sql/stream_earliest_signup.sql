SELECT email, customer_id, signup_date, message_id, count(*) OVER (PARTITION BY email) AS message_count,
       count(DISTINCT customer_id) OVER (PARTITION BY email) AS account_count
FROM ($customer_messages)
WHERE row_fault IS NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY signup_date, customer_id, message_id) = 1
