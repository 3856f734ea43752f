SELECT
    order_id,
    customer_id,
    order_date::VARCHAR AS order_date,
    amount::DOUBLE AS amount,
    arg_min(order_id, row_seq) OVER charge AS original_order_id,
    count(*) OVER charge AS group_size
FROM clean
WINDOW charge AS (PARTITION BY customer_id, clean.order_date, clean.amount)
QUALIFY order_id <> original_order_id
