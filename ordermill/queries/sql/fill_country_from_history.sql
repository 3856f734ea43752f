WITH history AS (
    SELECT
        *,
        lag(if(country = 'UNKNOWN', NULL, {'country': country, 'id': order_id, 'day': order_date})
            IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY order_date, row_seq) AS source
    FROM clean
)
SELECT
    order_id,
    customer_id,
    coalesce(source.country, 'UNKNOWN') AS filled_country,
    source.id AS source_order_id,
    (order_date - source.day)::INT AS age_days
FROM history
WHERE history.country = 'UNKNOWN'
