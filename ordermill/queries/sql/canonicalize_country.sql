SELECT
    coalesce(country_text, '') AS spelling,
    country,
    CASE
        WHEN country_text IS NULL THEN 'missing'
        WHEN country IN ('USA', 'UK', 'GHANA') THEN 'alias'
        ELSE 'unmapped'
    END AS outcome,
    count(*) AS row_count
FROM export
GROUP BY ALL
