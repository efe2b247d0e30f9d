timezone('UTC', order_ts)::DATE
