-- Every reading of each distinct text in number_texts.
WITH stripped AS (SELECT DISTINCT text, trim(text, $white_space) AS digits FROM number_texts),
exact AS (
    SELECT text, try_cast(IF(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), digits, NULL)
                          AS DECIMAL(38, 18)) AS number
    FROM stripped
),
rounded AS (SELECT *, round(IF(abs(number) < 1e11, number, NULL), 2) AS away FROM exact)
SELECT text, number,
       try_cast(IF(number = trunc(number), number, NULL) AS BIGINT) AS id,
       try_cast(trunc(number) AS INTEGER) AS quantity,
       try_cast(away AS DECIMAL(12, 2)) AS total,
       try_cast(IF(abs(away - number) = 0.005 AND away * 100 % 2 != 0, away - sign(number) * 0.01, away)
                AS DECIMAL(12, 2)) AS price
FROM rounded
