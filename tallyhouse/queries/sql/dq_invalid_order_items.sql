SELECT * FROM stored_order_items WHERE quantity <= 0 OR unit_price <= 0
