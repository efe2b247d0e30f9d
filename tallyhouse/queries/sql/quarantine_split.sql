SELECT COLUMNS(*)::VARCHAR, 'not_active_domestic' AS quarantine_reason, 'stored_customers' AS source_file
FROM stored_customers
WHERE (is_active AND country_code = 'ZA') IS NOT TRUE
