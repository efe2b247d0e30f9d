customer_id, email, full_name, signup_date, country_code, is_active
