WITH mentions AS (
    SELECT raw_customer_id AS spelling, order_date >= DATE '2024-05-01' AS recent FROM export
    UNION ALL
    SELECT customer_id, true FROM order_feed
),
keyed AS (
    SELECT
        *,
        regexp_replace(
            upper(regexp_replace(spelling, '[^A-Za-z0-9]', '', 'g')), '0*(\d+)', '\1', 'g'
        ) AS match_key
    FROM mentions
),
forgotten AS (
    SELECT DISTINCT spelling
    FROM keyed
    WHERE match_key <> '' AND match_key NOT IN (
        SELECT match_key FROM keyed WHERE recent AND match_key IS NOT NULL
    )
)
SELECT
    row_seq,
    if(outcome = 'kept', 'clean', 'quarantine') AS stored_in,
    if(outcome = 'kept', order_id, raw_order_id) AS order_id,
    CASE
        WHEN spelling IS NOT NULL THEN 'ERASED'
        WHEN outcome = 'kept' THEN customer_id
        ELSE raw_customer_id
    END AS customer_id,
    if(spelling IS NOT NULL, 'ERASED', raw_customer_id) AS export_customer_id
FROM outcomes LEFT JOIN forgotten ON spelling = raw_customer_id
