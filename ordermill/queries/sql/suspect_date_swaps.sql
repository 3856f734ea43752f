WITH dated AS (
    SELECT
        row_seq,
        order_date AS day,
        CASE
            WHEN date_format LIKE '%Y' AND day(day) <= 12 AND day(day) <> month(day)
            THEN make_date(year(day), day(day), month(day))
        END AS swapped,
        if(swapped IS NULL, day, NULL) AS anchor
    FROM export
    WHERE order_date IS NOT NULL
),
placed AS (
    SELECT
        *,
        lag(anchor IGNORE NULLS) OVER (ORDER BY row_seq) AS before,
        lead(anchor IGNORE NULLS) OVER (ORDER BY row_seq) AS after
    FROM dated
)
SELECT
    row_seq,
    day::VARCHAR AS order_date,
    swapped::VARCHAR AS swapped_date,
    before::VARCHAR AS before_date,
    after::VARCHAR AS after_date
FROM placed
WHERE abs(swapped - before) < abs(day - before) AND abs(swapped - after) < abs(day - after)
