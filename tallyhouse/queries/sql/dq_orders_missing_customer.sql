SELECT * EXCLUDE (currency) FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
