SELECT customer_id, full_name, email, country_code, lifetime_spend, order_count, spend_rank
FROM ($customer_spend_ranks) JOIN stored_customers USING (customer_id)
WHERE spend_rank <= 10
ORDER BY spend_rank, customer_id
