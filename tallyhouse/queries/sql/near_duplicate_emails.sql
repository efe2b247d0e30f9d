-- Two emails match if one wildcard, put in place of a character or between two, makes them equal.
WITH emails AS (
    SELECT lower(trim(email, $white_space)) AS address, min(customer_id) AS customer_id FROM stored_customers GROUP BY address
),
cuts AS (SELECT *, unnest(range(length(address) + 1)) AS cut FROM emails),
patterns AS (
    SELECT *, left(address, cut) AS head, unnest([substr(address, cut + 1), substr(address, cut + 2)]) AS tail FROM cuts
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b, a.customer_id AS customer_id_a, b.customer_id AS customer_id_b
FROM patterns a JOIN patterns b USING (head, tail)
WHERE a.address < b.address
