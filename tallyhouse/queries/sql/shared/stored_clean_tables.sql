customers AS (FROM stored_customers), orders AS (FROM stored_orders), order_items AS (FROM stored_order_items)
