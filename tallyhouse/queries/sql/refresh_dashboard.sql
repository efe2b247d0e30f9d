SELECT 'totals' AS dataset, count(*) AS row_count, sum(total_revenue) AS measure FROM ($warehouse_totals)
UNION ALL SELECT 'funnel', count(*), sum(rows_in)::DECIMAL(38, 2) FROM ($row_funnel)
UNION ALL SELECT 'quarantine', count(*), coalesce(sum(rejected_rows), 0)::DECIMAL(38, 2) FROM ($quarantine_summary)
UNION ALL SELECT 'daily', count(*), coalesce(sum(total_revenue), 0) FROM ($daily_metrics)
UNION ALL SELECT 'customers', count(*), coalesce(sum(lifetime_spend), 0) FROM ($headline_customers)
UNION ALL SELECT 'skus', count(*), coalesce(sum(revenue), 0) FROM ($headline_skus)
