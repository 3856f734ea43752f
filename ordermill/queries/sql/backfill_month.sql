WITH replacements AS (
    FROM reissue_clean WHERE order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
)
SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status, reissued
FROM (
    SELECT *, false AS reissued
    FROM clean
    WHERE order_date NOT BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
        AND order_id NOT IN (SELECT order_id FROM replacements)
    UNION ALL BY NAME
    SELECT *, true AS reissued FROM replacements
)
