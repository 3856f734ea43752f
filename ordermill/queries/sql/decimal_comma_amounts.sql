WITH written AS (
    SELECT order_id, order_date AS day, raw_amount, amount AS counted,
        trim(raw_amount, (FROM white_space)) AS text
    FROM clean
),
suspects AS (
    SELECT *, replace(replace(text, '.', ''), ',', '.')::DECIMAL(18, 2) AS meant
    FROM written
    WHERE regexp_full_match(text, '\+?(\d+|\d{1,3}\.\d{3}),\d\d?')
)
SELECT
    order_id,
    day::VARCHAR AS order_date,
    raw_amount,
    counted::DOUBLE AS amount,
    meant::DOUBLE AS meant_amount,
    (counted - meant)::DOUBLE AS overstated_by
FROM suspects
