SELECT
    file_name,
    usable,
    coalesce(last_no, 0) AS records,
    if(usable, 0, coalesce(last_no, 0)) AS unread,
    count(*) FILTER (delivered.reason = 'missing_order_id') AS missing_order_id,
    count(*) FILTER (delivered.reason = 'missing_customer_id') AS missing_customer_id,
    count(*) FILTER (delivered.reason = 'bad_date') AS bad_date,
    count(*) FILTER (delivered.reason = 'bad_amount') AS bad_amount,
    count(*) FILTER (delivered.reason = 'amount_not_positive') AS amount_not_positive,
    count(*) FILTER (delivered.reason = 'bad_status') AS bad_status,
    count(record_no) FILTER (delivered.reason IS NULL AND winner.order_id IS NULL) AS duplicate,
    count(winner.order_id) AS kept,
    coalesce(sum(winner.amount), 0)::DOUBLE AS kept_revenue
FROM headers
LEFT JOIN (SELECT file_name, max(record_no) AS last_no FROM lines GROUP BY ALL) USING (file_name)
LEFT JOIN delivered USING (file_name)
LEFT JOIN delivered_clean AS winner USING (file_name, record_no)
GROUP BY file_name, usable, last_no
