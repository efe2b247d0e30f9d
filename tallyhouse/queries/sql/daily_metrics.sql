WITH orders AS (FROM stored_orders)
SELECT order_date, order_date AS date, * EXCLUDE (order_date) FROM ($daily_figures) ORDER BY order_date
