order_id, customer_id, order_ts, status, total_amount, currency
