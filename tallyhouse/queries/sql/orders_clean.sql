WITH $cascade
SELECT * FROM orders
