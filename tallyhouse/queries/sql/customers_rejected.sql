-- Without ingested_at, which is the time of the run.
WITH $cascade
SELECT raw.*, reason AS quarantine_reason, 'customers.csv' AS source_file FROM judged_customers WHERE reason IS NOT NULL
