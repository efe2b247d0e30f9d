-- The fifteen constraints over the tables customers, orders and order_items.
SELECT 'customers' AS table_name, 'not_null' AS constraint_name, count(*) AS violations FROM customers
WHERE customer_id IS NULL OR email IS NULL OR full_name IS NULL OR signup_date IS NULL OR is_active IS NULL
UNION ALL SELECT 'customers', 'primary_key', count(customer_id) - count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'customers', 'email_unique', count(email) - count(DISTINCT email) FROM customers
UNION ALL SELECT 'customers', 'email_lowercase', count(*) FROM customers WHERE email != lower(email)
UNION ALL SELECT 'customers', 'code_length', count(*) FROM customers WHERE length(country_code) > 2
UNION ALL SELECT 'orders', 'not_null', count(*) FROM orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_ts IS NULL OR status IS NULL OR total_amount IS NULL
   OR currency IS NULL
UNION ALL SELECT 'orders', 'primary_key', count(order_id) - count(DISTINCT order_id) FROM orders
UNION ALL SELECT 'orders', 'foreign_key', count(customer_id) FROM orders ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'orders', 'status_allowed', count(*) FROM orders WHERE status NOT IN $statuses
UNION ALL SELECT 'orders', 'code_length', count(*) FROM orders WHERE length(currency) > 3
UNION ALL SELECT 'order_items', 'not_null', count(*) FROM order_items
WHERE order_id IS NULL OR line_no IS NULL OR sku IS NULL OR quantity IS NULL OR unit_price IS NULL
UNION ALL SELECT 'order_items', 'primary_key', count(*) - count(DISTINCT (order_id, line_no)) FROM order_items
WHERE order_id IS NOT NULL AND line_no IS NOT NULL
UNION ALL SELECT 'order_items', 'foreign_key', count(order_id) FROM order_items ANTI JOIN orders USING (order_id)
UNION ALL SELECT 'order_items', 'quantity_positive', count(*) FROM order_items WHERE quantity <= 0
UNION ALL SELECT 'order_items', 'price_positive', count(*) FROM order_items WHERE unit_price <= 0
