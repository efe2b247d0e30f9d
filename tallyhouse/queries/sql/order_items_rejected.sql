-- Without ingested_at, which is the time of the run.
WITH $cascade
SELECT raw.*, reason AS quarantine_reason, 'order_items.csv' AS source_file FROM judged_items WHERE reason IS NOT NULL
