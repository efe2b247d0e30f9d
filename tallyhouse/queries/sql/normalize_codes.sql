WITH $cascade,
readings (entity, column_name, raw_text, loaded_as) AS (
    SELECT 'customers', 'country_code', raw.country_code, country_code FROM judged_customers
    UNION ALL SELECT 'customers', 'is_active', raw.is_active, is_active::VARCHAR FROM judged_customers
    UNION ALL SELECT 'orders', 'status', raw.status, status FROM judged_orders
    UNION ALL SELECT 'orders', 'currency', raw.currency, currency FROM judged_orders
)
SELECT *, count(*) AS row_count FROM readings GROUP BY ALL
