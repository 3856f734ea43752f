SELECT
    row_seq,
    CASE
        WHEN amount_text IS NULL THEN 'missing'
        WHEN unrounded IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS outcome,
    unrounded::VARCHAR::DOUBLE AS unrounded,
    amount::DOUBLE AS amount
FROM export
