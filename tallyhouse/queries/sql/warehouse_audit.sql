WITH $stored_clean_tables
SELECT table_name, constraint_name, violations, n AS rows_checked
FROM ($violations) JOIN ($stored_sizes) USING (table_name)
