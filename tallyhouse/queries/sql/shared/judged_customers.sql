-- The rows of typed_customers with their place in the queue for their email, and their reason.
SELECT *,
       row_number() OVER (PARTITION BY email, row_fault
                          ORDER BY signup_date, customer_id, raw.customer_id, raw.email, raw.full_name,
                                   raw.signup_date, raw.country_code, raw.is_active) AS place,
       coalesce(row_fault, IF(place > 1, 'duplicate_email', NULL)) AS reason
FROM typed_customers
