WITH candidates AS (
    SELECT $customer_columns
    FROM ($customer_messages)
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, message_id DESC) = 1
),
accepted AS (
    FROM candidates SEMI JOIN stored_customers USING (customer_id, email)
    UNION ALL
    FROM candidates ANTI JOIN stored_customers USING (email)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY signup_date, customer_id) = 1
),
differing AS (FROM accepted EXCEPT FROM stored_customers)
SELECT *, IF(customer_id IN (SELECT customer_id FROM stored_customers), 'updated', 'inserted') AS change FROM differing
UNION ALL SELECT *, 'unchanged' FROM stored_customers ANTI JOIN differing USING (customer_id)
