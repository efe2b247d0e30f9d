WITH time_texts AS (SELECT signup_date AS text FROM raw_customers)
SELECT text AS raw_text, count(*) AS row_count, day AS parsed_date
FROM time_texts LEFT JOIN ($time_readings) USING (text)
GROUP BY ALL
