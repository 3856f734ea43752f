SELECT
    order_id,
    customer_id,
    order_date::VARCHAR AS order_date,
    row_number() OVER in_time AS order_no,
    (clean.order_date - lag(clean.order_date) OVER in_time)::INT AS days_since_previous,
    (sum(amount) OVER in_time)::DOUBLE AS running_revenue
FROM clean
WINDOW in_time AS (PARTITION BY customer_id ORDER BY clean.order_date, row_seq)
