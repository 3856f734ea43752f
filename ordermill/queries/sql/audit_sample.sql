SELECT
    row_seq,
    outcome,
    raw_order_id AS order_id, raw_customer_id AS customer_id, raw_country AS country,
    raw_order_date AS order_date, raw_amount AS amount, raw_status AS status,
    count(*) OVER (PARTITION BY outcome) AS outcome_rows
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY outcome ORDER BY sha256(row_seq::VARCHAR)) <= 50
