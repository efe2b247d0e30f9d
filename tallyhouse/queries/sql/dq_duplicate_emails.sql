SELECT email, duplicate_count, list(customer_id ORDER BY holder_no) AS customer_ids,
       min(signup_date) AS earliest_signup, max(signup_date) AS latest_signup
FROM ($shared_email_holders)
GROUP BY ALL
