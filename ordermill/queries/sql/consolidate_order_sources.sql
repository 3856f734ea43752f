WITH replacements AS (
    FROM reissue_clean WHERE order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
),
backfilled AS (
    SELECT *, 'export' AS source, row_seq AS source_no
    FROM clean
    WHERE order_date NOT BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
        AND order_id NOT IN (SELECT order_id FROM replacements)
    UNION ALL BY NAME
    SELECT *, 'reissue' AS source, row_seq AS source_no FROM replacements
),
with_files AS (
    FROM backfilled
    UNION ALL BY NAME
    SELECT *, 'file' AS source, record_no AS source_no
    FROM delivered_clean
    WHERE order_id NOT IN (SELECT order_id FROM backfilled)
),
latest AS (
    FROM feed
    WHERE reason IS NULL
        OR (order_id IS NOT NULL AND status IN ('CANCELLED', 'RETURNED', 'REFUNDED'))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT
    order_id, customer_id, country, order_date::VARCHAR AS order_date, amount::DOUBLE AS amount,
    status, source, source_no, file_name
FROM (
    FROM with_files WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL BY NAME
    SELECT *, 'feed' AS source, message_id AS source_no FROM latest WHERE reason IS NULL
)
