WITH $cascade
SELECT email, place AS signup_order, dropped.customer_id AS dropped_customer_id,
       dropped.signup_date AS dropped_signup_date, kept.customer_id AS kept_customer_id,
       kept.signup_date AS kept_signup_date
FROM judged_customers dropped JOIN customers kept USING (email)
WHERE reason = 'duplicate_email'
