WITH sizes AS ($stored_sizes)
SELECT clean.table_name AS entity, clean.n + held.n AS rows_in, clean.n AS loaded_clean, held.n AS quarantined
FROM sizes clean JOIN sizes held ON held.table_name = 'quarantine_' || clean.table_name
