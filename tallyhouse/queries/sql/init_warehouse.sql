WITH relations (relation_name, kind, column_count, row_count) AS (
    SELECT table_name, 'table', IF(table_name LIKE 'quarantine%', 9, 6), n FROM ($stored_sizes)
    UNION ALL SELECT 'v_daily_metrics', 'view', 5, count(*) FROM ($daily_metrics)
    UNION ALL SELECT 'v_top_customers', 'view', 7, count(*) FROM ($top_customers)
    UNION ALL SELECT 'v_top_skus', 'view', 7, count(*) FROM ($top_skus)
    UNION ALL SELECT 'v_dq_duplicate_emails', 'view', 5, count(*) FROM ($dq_duplicate_emails)
    UNION ALL SELECT 'v_dq_orders_missing_customer', 'view', 5, count(*) FROM ($dq_orders_missing_customer)
    UNION ALL SELECT 'v_dq_invalid_order_items', 'view', 6, count(*) FROM ($dq_invalid_order_items)
    UNION ALL SELECT 'v_dq_invalid_order_status', 'view', 6, count(*) FROM ($dq_invalid_order_status)
    UNION ALL SELECT 'v_quarantine_summary', 'view', 5, count(*) FROM ($quarantine_summary)
)
SELECT relation_name, kind, column_count, 0::BIGINT AS rows_when_new, row_count FROM relations
