WITH customer_records AS (FROM raw_customers),
typed_customers AS (
    SELECT * REPLACE (coalesce(row_fault, IF(country_code IS NULL, 'missing_country_code', NULL)) AS row_fault)
    FROM ($typed_customers)
),
$below_typed_customers
SELECT entity, coalesce(reason, 'clean') AS outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
