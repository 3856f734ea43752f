SELECT
    row_seq,
    order_date::VARCHAR AS order_date,
    CASE if(order_date IS NULL, NULL, date_format)
        WHEN '%Y-%m-%d' THEN 'ymd_dash'
        WHEN '%m/%d/%Y' THEN 'mdy_slash'
        WHEN '%Y/%m/%d' THEN 'ymd_slash'
        WHEN '%d-%m-%Y' THEN 'dmy_dash'
    END AS date_form,
    order_date IS NOT NULL AND raw_order_date = date_text AND length(date_text) = 10 AS strict_ok
FROM export
