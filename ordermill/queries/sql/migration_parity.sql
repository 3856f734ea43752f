SELECT
    order_id,
    CASE
        WHEN script.row_seq IS NULL THEN 'only_strict'
        WHEN strict.row_seq IS NULL THEN 'only_script'
        WHEN strict.row_seq <> script.row_seq THEN 'other_row'
        WHEN (strict.customer_id, strict.country, strict.order_date, strict.amount, strict.status)
            <> (script.customer_id, script.country, script.order_date, script.amount, script.status)
            THEN 'other_values'
    END AS difference,
    strict.row_seq AS strict_seq,
    script.row_seq AS script_seq,
    strict.amount::DOUBLE AS strict_amount,
    script.amount::DOUBLE AS script_amount
FROM strict_clean AS strict FULL JOIN round_last_clean AS script USING (order_id)
WHERE difference IS NOT NULL
