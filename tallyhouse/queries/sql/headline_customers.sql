SELECT * FROM ($top_customers) ORDER BY spend_rank, customer_id LIMIT 5
