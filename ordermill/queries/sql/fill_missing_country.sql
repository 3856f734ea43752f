SELECT row_seq, raw_country, coalesce(country_text, 'UNKNOWN') AS country FROM export
