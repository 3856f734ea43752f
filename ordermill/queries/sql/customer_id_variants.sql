WITH spellings AS (
    SELECT
        customer_id,
        regexp_replace(
            upper(regexp_replace(customer_id, '[^A-Za-z0-9]', '', 'g')), '0*(\d+)', '\1', 'g'
        ) AS match_key,
        count(*) AS order_count,
        sum(amount)::DOUBLE AS revenue
    FROM clean
    GROUP BY ALL
)
SELECT
    customer_id,
    match_key,
    first(customer_id) OVER (PARTITION BY match_key ORDER BY order_count DESC, customer_id)
        AS main_customer_id,
    order_count,
    revenue
FROM spellings
WHERE match_key <> ''
QUALIFY count(*) OVER (PARTITION BY match_key) > 1
