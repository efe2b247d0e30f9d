SELECT table_name, n AS rows_before, n AS rows_unconfirmed, 0::BIGINT AS rows_after,
       IF(table_name LIKE 'quarantine%', 9, 6) AS column_count
FROM ($stored_sizes)
