SELECT (SELECT count(*) FROM stored_customers) AS clean_customers, count(*) AS clean_orders,
       (SELECT count(*) FROM stored_order_items) AS clean_items,
       (SELECT count(*) FROM quarantine_customers) AS q_customers, (SELECT count(*) FROM quarantine_orders) AS q_orders,
       (SELECT count(*) FROM quarantine_order_items) AS q_items, coalesce(sum(total_amount), 0) AS total_revenue
FROM stored_orders
