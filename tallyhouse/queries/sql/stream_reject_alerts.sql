SELECT timezone('UTC', date_trunc('hour', timezone('UTC', sent_at))) AS hour_start, count(*) AS message_count,
       count(*) FILTER (row_fault = 'invalid_email_format') AS bad_email,
       count(*) FILTER (row_fault = 'invalid_signup_date') AS bad_date,
       count(row_fault) / count(*) AS reject_rate, count(row_fault) * 20 > count(*) AS alert
FROM ($customer_messages)
GROUP BY hour_start
