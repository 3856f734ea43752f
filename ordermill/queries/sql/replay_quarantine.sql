WITH widened AS (
    SELECT
        * REPLACE (
            CASE
                WHEN order_date IS NOT NULL THEN order_date
                WHEN date_text SIMILAR TO '0000\d{4}|.*\.0000' THEN NULL
                WHEN date_text SIMILAR TO '\d\d?\.\d\d?\.\d{4}'
                    THEN try_strptime(date_text, '%d.%m.%Y')::DATE
                WHEN date_text SIMILAR TO '\d{8}' THEN try_strptime(date_text, '%Y%m%d')::DATE
            END AS order_date
        )
    FROM export
),
survivors AS (
    FROM widened
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND amount > 0 AND status IN ('PAID', 'SHIPPED')
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)
)
SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status,
    row_seq,
    if(order_id IN (SELECT order_id FROM clean), 'replaced', 'added') AS change
FROM survivors
WHERE reason IS NOT NULL
