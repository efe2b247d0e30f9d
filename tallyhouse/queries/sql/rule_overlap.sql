WITH $cascade
SELECT bad_ts, bad_status, bad_customer, bad_total, count(*) AS row_count, reason AS first_reason
FROM judged_orders
GROUP BY ALL
