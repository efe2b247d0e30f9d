-- The date and instant of each readable text in time_texts.
WITH stripped AS (SELECT DISTINCT text, trim(text, $white_space) AS written FROM time_texts),
shaped AS (
    SELECT text,
           CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}')
                    THEN regexp_replace(written, '(\d+)/(\d+)/(\d+)', '\3-\1-\2')
                WHEN regexp_full_match(written, '[A-Z][a-z]+ \d\d?, \d{4}')
                    THEN strftime(try_strptime(written, '%B %d, %Y'), '%Y-%m-%d')
                WHEN regexp_full_match(written,
                     '\d{4}(-\d\d?-|/\d\d?/)\d\d?([T ]\d\d?:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?')
                    THEN written
           END AS year_first
    FROM stripped
),
parts AS (
    SELECT text, regexp_extract(year_first, '(\d+).(\d+).(\d+).?(\d*):?(\d*):?(\d*)\.?(\d*)([+-]?)(\d*):?(\d*)',
                                ['y', 'm', 'd', 'h', 'mi', 's', 'f', 'sign', 'zh', 'zm']) AS p
    FROM shaped
    WHERE year_first IS NOT NULL
),
numbers AS (
    SELECT text, try_cast(concat_ws('-', p.y, p.m, p.d) AS DATE) AS day,
           ('0' || p.h)::BIGINT AS h, ('0' || p.mi)::BIGINT AS mi, ('0' || p.s)::BIGINT AS s,
           rpad(p.f, 6, '0')::BIGINT AS micros,
           IF(p.sign = '-', -1, 1) * (('0' || p.zh)::BIGINT * 60 + ('0' || p.zm)::BIGINT) AS east
    FROM parts
)
SELECT text, day,
       timezone('UTC', day + to_microseconds(((h * 60 + mi - east) * 60 + s) * 1000000 + micros)) AS instant
FROM numbers
WHERE year(day) BETWEEN 1678 AND 2261 AND h <= 23 AND mi <= 59 AND s <= 59 AND abs(east) <= 18 * 60
