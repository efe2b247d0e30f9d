WITH heard AS (SELECT customer_id, min(sent_at) AS heard_at FROM customer_feed GROUP BY customer_id)
SELECT DISTINCT message_id, order_id, customer_id,
       CASE WHEN heard_at <= sent_at THEN 'known' WHEN heard_at <= sent_at + INTERVAL 24 HOUR THEN 'awaited'
            ELSE 'missing_customer_fk' END AS outcome,
       IF(outcome = 'missing_customer_fk', NULL, heard_at) AS customer_sent_at
FROM order_feed ANTI JOIN stored_customers USING (customer_id) LEFT JOIN heard USING (customer_id)
