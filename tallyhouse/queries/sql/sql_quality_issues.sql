SELECT 'dq_duplicate_emails' AS issue, count(*) AS findings FROM ($dq_duplicate_emails)
UNION ALL SELECT 'dq_orders_missing_customer', count(*) FROM ($dq_orders_missing_customer)
UNION ALL SELECT 'dq_invalid_order_items', count(*) FROM ($dq_invalid_order_items)
UNION ALL SELECT 'dq_invalid_order_status', count(*) FROM ($dq_invalid_order_status)
UNION ALL SELECT 'quarantined_rows', count(*) FROM ($rejections)
