SELECT count(*) AS clean_rows FROM clean
