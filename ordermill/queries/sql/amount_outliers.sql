WITH medians AS (
    SELECT country, list_sort(list(amount))[(count(*) + 1) // 2] AS median
    FROM clean
    GROUP BY country
)
SELECT order_id, country, amount::DOUBLE AS amount, median::DOUBLE AS median_amount, raw_amount
FROM clean JOIN medians USING (country)
WHERE clean.amount > 20 * median::DECIMAL(38, 2)
