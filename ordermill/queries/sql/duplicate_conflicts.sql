SELECT
    order_id,
    count(*) AS valid_rows,
    count(DISTINCT (customer_id, country, order_date, amount, status)) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
        if(count(DISTINCT country) > 1, 'country', NULL),
        if(count(DISTINCT order_date) > 1, 'order_date', NULL),
        if(count(DISTINCT amount) > 1, 'amount', NULL),
        if(count(DISTINCT status) > 1, 'status', NULL)
    ) AS differing_columns,
    min(row_seq) AS kept_seq,
    arg_min(amount, row_seq)::DOUBLE AS kept_amount,
    min(amount)::DOUBLE AS min_amount,
    max(amount)::DOUBLE AS max_amount
FROM valid
GROUP BY order_id
HAVING versions > 1
