SELECT
    (SELECT count(*) FROM raw_orders) AS input_rows,
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(*) FROM daily) AS summary_days
