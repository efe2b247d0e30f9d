WITH dated AS (
    SELECT status, date_trunc('month', $order_day)::DATE AS month, (max(month) OVER () - INTERVAL 1 MONTH)::DATE AS wanted
    FROM stored_orders
)
SELECT max(wanted) AS month_start, count(*) FILTER (month = wanted AND status = 'cancelled') AS cancelled_orders FROM dated
