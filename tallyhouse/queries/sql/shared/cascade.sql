customer_records AS (FROM raw_customers),
typed_customers AS ($typed_customers),
$below_typed_customers
