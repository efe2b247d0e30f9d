SELECT unnest(['stopped', 'restarted', 'repeated']) AS phase, table_name,
       unnest([rows_before, rows_after, rows_after]) AS visible_rows
FROM ($load_fresh)
