WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, lower(trim(email, $white_space)) AS address
    FROM (SELECT customer_id, email FROM stored_customers UNION SELECT customer_id, email FROM customer_feed)
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
    FROM used a JOIN used b USING (address)
    WHERE regexp_full_match(address, '[^@]+@[^@]+\.[^@]+') AND translate(address, $white_space, '') = address
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM used
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY customer_id
