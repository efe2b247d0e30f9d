"""Common analyst queries, as SQL for `adhoc.run_sql`. `:today` is a date parameter."""

TOP_SPENDERS = """
    SELECT customer_id, full_name, email, lifetime_spend, spend_rank
    FROM v_top_customers
    ORDER BY spend_rank, customer_id
    LIMIT 3
"""

CANCELLED_LAST_MONTH = """
    SELECT add_months(trunc(:today, 'month'), -1) AS month_start, count(*) AS cancelled_orders
    FROM orders
    WHERE status = 'cancelled'
      AND order_ts >= timestamp_seconds(86400L * unix_date(add_months(trunc(:today, 'month'), -1)))
      AND order_ts < timestamp_seconds(86400L * unix_date(trunc(:today, 'month')))
"""

QUALITY_ISSUES = """
    SELECT 'dq_duplicate_emails' AS issue, count(*) AS findings FROM v_dq_duplicate_emails
    UNION ALL SELECT 'dq_orders_missing_customer', count(*) FROM v_dq_orders_missing_customer
    UNION ALL SELECT 'dq_invalid_order_items', count(*) FROM v_dq_invalid_order_items
    UNION ALL SELECT 'dq_invalid_order_status', count(*) FROM v_dq_invalid_order_status
    UNION ALL SELECT 'quarantined_rows', coalesce(sum(rejected_rows), 0) FROM v_quarantine_summary
"""

# Filter directly on order_ts so the predicate is pushed down to the scan.
REVENUE_THIS_WEEK = """
    SELECT date_from_unix_date(int(floor(unix_seconds(order_ts) / 86400))) AS order_date,
           count(*) AS orders_count,
           CAST(sum(total_amount) AS DECIMAL(38, 2)) AS total_revenue
    FROM orders
    WHERE order_ts >= timestamp_seconds(86400L * unix_date(trunc(:today, 'week')))
      AND order_ts < timestamp_seconds(86400L * unix_date(date_add(:today, 1)))
    GROUP BY order_date
    ORDER BY order_date
"""

BEST_SELLING_SKU = """
    WITH units AS (SELECT sku, sum(quantity) AS units_sold FROM order_items GROUP BY sku)
    SELECT sku, units_sold
    FROM units
    WHERE units_sold = (SELECT max(units_sold) FROM units)
"""

# Counts the quarantined rows whose key has since been loaded, and the keys that are still missing.
QUARANTINE_BACKLOG = """
    WITH records (entity, id, line, held) AS (
        SELECT 'customers', string(customer_id), '', false FROM customers
        UNION ALL SELECT 'customers', trim(customer_id), '', true FROM quarantine_customers
        UNION ALL SELECT 'orders', string(order_id), '', false FROM orders
        UNION ALL SELECT 'orders', trim(order_id), '', true FROM quarantine_orders
        UNION ALL SELECT 'order_items', string(order_id), string(line_no), false FROM order_items
        UNION ALL SELECT 'order_items', trim(order_id), trim(line_no), true FROM quarantine_order_items
    ),
    keys AS (SELECT entity, count_if(held) AS held_rows, every(held) AS missing FROM records GROUP BY entity, id, line),
    backlog AS (
        SELECT entity, sum(IF(missing, 0, held_rows)) AS rows_stored_since, count_if(missing) AS keys_still_missing
        FROM keys
        GROUP BY entity
    ),
    rejected AS (SELECT entity, sum(rejected_rows) AS quarantined_rows FROM v_quarantine_summary GROUP BY entity)
    SELECT * FROM rejected JOIN backlog USING (entity) ORDER BY entity
"""
