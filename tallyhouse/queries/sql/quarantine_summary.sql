SELECT entity, quarantine_reason, count(*) AS rejected_rows, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM ($rejections)
GROUP BY ALL
ORDER BY entity, rejected_rows DESC, quarantine_reason
