SELECT email, customer_id, signup_date, count(*) OVER (PARTITION BY email) AS duplicate_count,
       row_number() OVER (PARTITION BY email ORDER BY signup_date, customer_id) AS holder_no
FROM stored_customers
QUALIFY duplicate_count > 1
