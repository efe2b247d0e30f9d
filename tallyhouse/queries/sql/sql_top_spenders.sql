SELECT customer_id, full_name, email, lifetime_spend, spend_rank
FROM ($customer_spend_ranks) JOIN stored_customers USING (customer_id)
ORDER BY lifetime_spend DESC, customer_id
LIMIT 3
