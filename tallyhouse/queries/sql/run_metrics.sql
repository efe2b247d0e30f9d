WITH $cascade,
chains (entity, reasons) AS (
    VALUES ('customers', ['invalid_email_format', 'invalid_signup_date', 'duplicate_email']),
           ('orders', ['invalid_order_ts', 'invalid_status', 'missing_customer_fk', 'invalid_total_amount']),
           ('order_items', ['non_positive_quantity', 'non_positive_unit_price', 'missing_order_fk'])
),
steps AS (SELECT entity, generate_subscripts(reasons, 1)::INTEGER AS step_no, unnest(reasons) AS quarantine_reason FROM chains),
exits AS (SELECT entity, coalesce(list_position(reasons, reason), 99) AS left_at FROM outcomes JOIN chains USING (entity))
SELECT entity, step_no, quarantine_reason, count(*) FILTER (left_at >= step_no) AS rows_in,
       count(*) FILTER (left_at = step_no) AS rows_quarantined, count(*) FILTER (left_at > step_no) AS rows_out
FROM steps LEFT JOIN exits USING (entity)
GROUP BY entity, step_no, quarantine_reason
