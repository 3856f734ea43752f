SELECT
    row_seq,
    raw_order_id AS order_id, raw_customer_id AS customer_id, raw_country AS country,
    raw_order_date AS order_date, raw_amount AS amount, raw_status AS status,
    outcome AS reason,
    kept_seq
FROM outcomes
WHERE outcome <> 'kept'
