WITH paid AS (
    SELECT order_id, min(sent_at) AS paid_at, paid_at + INTERVAL 168 HOUR AS due_at
    FROM feed
    WHERE reason IS NULL AND status = 'PAID'
    GROUP BY order_id
),
shipments AS (
    SELECT order_id AS shipped_id, sent_at FROM feed WHERE reason IS NULL AND status = 'SHIPPED'
)
SELECT
    order_id,
    paid_at,
    min(sent_at) AS shipped_at,
    CASE
        WHEN shipped_at IS NOT NULL THEN 'shipped'
        WHEN (SELECT max(sent_at) FROM order_feed) > due_at THEN 'overdue'
        ELSE 'waiting'
    END AS outcome
FROM paid LEFT JOIN shipments ON shipped_id = order_id AND sent_at BETWEEN paid_at AND due_at
GROUP BY order_id, paid_at, due_at
