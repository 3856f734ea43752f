WITH columns AS (
    SELECT unnest(['order_id', 'customer_id', 'country', 'order_date', 'amount', 'status']) AS name
),
cells AS (
    SELECT name, true AS present, text, trim(text, (FROM white_space)) AS value
    FROM raw_orders
    UNPIVOT INCLUDE NULLS (
        text FOR name IN (order_id, customer_id, country, order_date, amount, status)
    )
),
commonest AS (
    SELECT name, value AS top_value, count(*) AS top_rows
    FROM cells
    WHERE value <> ''
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY top_rows DESC, value) = 1
)
SELECT
    name AS column_name,
    count(present) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (value = '') AS blank_rows,
    count(*) FILTER (value <> '' AND value <> text) AS padded_rows,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(text)) AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_rows), 0) AS top_rows
FROM columns LEFT JOIN cells USING (name) LEFT JOIN commonest USING (name)
GROUP BY name
