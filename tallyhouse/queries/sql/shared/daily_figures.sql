-- Figures per UTC day of the table orders. The average is rounded in whole cents.
SELECT order_date, orders_count, total_revenue,
       (sign(total_revenue) * ((2 * cents + totals) // (2 * totals))::BIGINT * 0.01)::DECIMAL(12, 2) AS average_order_value
FROM (
    SELECT $order_day AS order_date, count(*) AS orders_count, sum(total_amount) AS total_revenue,
           (abs(total_revenue) * 100)::HUGEINT AS cents, count(total_amount) AS totals
    FROM orders
    GROUP BY order_date
)
