SELECT * FROM ($daily_metrics) ORDER BY order_date DESC LIMIT 7
