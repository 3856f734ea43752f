WITH judged AS (
    SELECT
        file_name,
        min(file_name) OVER (PARTITION BY csv_text) AS original,
        CASE
            WHEN NOT usable THEN 'rejected'
            WHEN original < file_name THEN 'copy'
            ELSE 'loaded'
        END AS outcome
    FROM order_files JOIN headers USING (file_name)
),
sizes AS (SELECT file_name, count(*) AS size FROM records GROUP BY ALL),
credits AS (
    SELECT file_name, count(*) AS orders, sum(amount) AS revenue FROM delivered_clean GROUP BY ALL
)
SELECT
    file_name,
    outcome,
    if(outcome = 'copy', original, NULL) AS copy_of,
    if(outcome = 'loaded', coalesce(size, 0), 0) AS record_count,
    coalesce(orders, 0) AS new_orders,
    coalesce(revenue, 0)::DOUBLE AS new_revenue
FROM judged LEFT JOIN sizes USING (file_name) LEFT JOIN credits USING (file_name)
