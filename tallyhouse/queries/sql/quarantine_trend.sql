WITH days AS (
    SELECT entity, quarantine_reason, timezone('UTC', ingested_at)::DATE AS ingest_date, count(*) AS rejected_rows
    FROM ($rejections)
    GROUP BY ALL
)
SELECT today.*,
       sum(IF(today.ingest_date - past.ingest_date BETWEEN 1 AND 7, past.rejected_rows, 0))::BIGINT AS prior_week_rows,
       sum(past.rejected_rows)::BIGINT AS rows_to_date
FROM days today JOIN days past USING (entity, quarantine_reason)
WHERE past.ingest_date <= today.ingest_date
GROUP BY ALL
