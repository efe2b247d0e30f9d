-- Without ingested_at, which is the time of the run.
WITH $cascade
SELECT raw.*, reason AS quarantine_reason, 'orders.jsonl' AS source_file FROM judged_orders WHERE reason IS NOT NULL
