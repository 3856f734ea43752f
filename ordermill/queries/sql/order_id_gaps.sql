WITH numbers AS (
    SELECT DISTINCT try_cast(order_id AS BIGINT) AS number
    FROM export
    WHERE order_id SIMILAR TO '\d{1,18}'
)
SELECT
    number + 1 AS gap_start,
    lead(number) OVER (ORDER BY number) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_ids
FROM numbers
QUALIFY missing_ids > 0
