WITH excluded AS (
    FROM export
    WHERE reason = 'bad_status' AND order_id NOT IN (SELECT order_id FROM valid)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)
)
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    coalesce(status, 'missing') AS status,
    count(*) AS order_count,
    sum(amount)::DOUBLE AS excluded_amount
FROM excluded
GROUP BY ALL
