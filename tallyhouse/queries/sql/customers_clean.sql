WITH $cascade
SELECT * FROM customers
