WITH unread AS (
    SELECT 'order_date' AS column_name, date_text AS text FROM export WHERE order_date IS NULL
    UNION ALL
    SELECT 'amount', trim(raw_amount, (FROM white_space)) FROM export WHERE amount IS NULL
)
SELECT
    column_name,
    regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
    count(*) AS row_count,
    count(DISTINCT text) AS distinct_values,
    min(text) AS example
FROM unread
WHERE text <> ''
GROUP BY ALL
