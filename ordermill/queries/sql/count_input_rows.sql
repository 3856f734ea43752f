SELECT count(*) AS input_rows FROM raw_orders
