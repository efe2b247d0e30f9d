WITH $cascade
SELECT * FROM (
    WITH customers AS (FROM judged_customers), orders AS (FROM judged_orders), order_items AS (FROM judged_items)
    $violations
)
