WITH orders AS ($upsert_orders)
SELECT order_date, coalesce(was.orders_count, 0) AS old_count, coalesce(was.total_revenue, 0) AS old_revenue,
       coalesce(now.orders_count, 0) AS new_count, coalesce(now.total_revenue, 0) AS new_revenue,
       now.average_order_value AS new_average
FROM ($daily_metrics) was FULL JOIN ($daily_figures) now USING (order_date)
WHERE old_count != new_count OR old_revenue != new_revenue
