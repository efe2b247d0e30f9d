WITH totals AS ($warehouse_totals),
lines AS (
    SELECT 'totals' AS section, unnest([1, 2, 3, 4]) AS line_no,
           unnest(['total_customers', 'total_orders', 'total_items', 'total_revenue']) AS label,
           unnest([clean_customers, clean_orders, clean_items, NULL]) AS tally,
           unnest([NULL, NULL, NULL, total_revenue]) AS amount
    FROM totals
    UNION ALL BY NAME
    SELECT 'days' AS section, row_number() OVER (ORDER BY order_date DESC) AS line_no, order_date::VARCHAR AS label,
           orders_count AS tally, total_revenue AS amount, average_order_value AS average
    FROM ($recent_days)
    UNION ALL BY NAME
    SELECT 'customers' AS section, row_number() OVER (ORDER BY spend_rank, customer_id) AS line_no, email AS label,
           order_count AS tally, lifetime_spend AS amount, spend_rank AS main_rank
    FROM ($headline_customers)
    UNION ALL BY NAME
    SELECT 'skus' AS section, row_number() OVER (ORDER BY revenue DESC, sku, category) AS line_no, sku AS label,
           units_sold AS tally, revenue AS amount, revenue_rank AS main_rank, units_rank
    FROM ($headline_skus)
    UNION ALL BY NAME
    SELECT 'quarantine' AS section, row_number() OVER (ORDER BY entity, rejected_rows DESC, quarantine_reason) AS line_no,
           entity || '/' || quarantine_reason AS label, rejected_rows AS tally
    FROM ($quarantine_summary)
)
SELECT * REPLACE (line_no::INTEGER AS line_no) FROM lines
