SELECT order_date, orders_count, total_revenue
FROM ($daily_metrics)
QUALIFY order_date >= date_trunc('week', max(order_date) OVER ())
