SELECT
    order_id,
    CASE
        WHEN old.row_seq IS NULL THEN 'added'
        WHEN new.row_seq IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    nullif(concat_ws(
        ',',
        if(old.customer_id <> new.customer_id, 'customer_id', NULL),
        if(old.country <> new.country, 'country', NULL),
        if(old.order_date <> new.order_date, 'order_date', NULL),
        if(old.amount <> new.amount, 'amount', NULL),
        if(old.status <> new.status, 'status', NULL)
    ), '') AS changed_columns,
    old.order_date::VARCHAR AS old_date,
    new.order_date::VARCHAR AS new_date,
    old.amount::DOUBLE AS old_amount,
    new.amount::DOUBLE AS new_amount
FROM clean AS old FULL JOIN reissue_clean AS new USING (order_id)
WHERE (old_date LIKE '2025-02-%' OR new_date LIKE '2025-02-%')
    AND (change <> 'changed' OR changed_columns IS NOT NULL)
