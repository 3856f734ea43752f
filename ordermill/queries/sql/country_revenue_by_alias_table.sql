SELECT
    coalesce(target, upper(replace(country_text, 'ß', 'SS')), 'UNKNOWN') AS country,
    count(*) AS order_count,
    count(target) AS mapped_orders,
    sum(amount)::DOUBLE AS revenue
FROM clean LEFT JOIN aliases ON alias = lower(replace(country_text, 'İ', 'i' || chr(775)))
GROUP BY 1
