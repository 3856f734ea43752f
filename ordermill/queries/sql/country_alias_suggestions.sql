WITH unmapped AS (
    SELECT lower(replace(country_text, 'İ', 'i' || chr(775))) AS spelling, count(*) AS row_count
    FROM export
    WHERE spelling NOT IN (SELECT alias FROM aliases) AND country_text IS NOT NULL
    GROUP BY spelling
),
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
pairs AS (
    SELECT
        *,
        list_distinct(string_split(spelling || alias, '')) AS letters,
        [chr(list_position(letters, letter)) FOR letter IN string_split(spelling, '')] AS one,
        [chr(list_position(letters, letter)) FOR letter IN string_split(alias, '')] AS other
    FROM unmapped JOIN aliases ON abs(length(spelling) - length(alias)) <= 2
),
near AS (
    SELECT *, levenshtein(array_to_string(one, ''), array_to_string(other, '')) AS distance
    FROM pairs
    WHERE distance <= 2 AND distance * 2 < length(spelling)
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, alias) = 1
)
SELECT
    spelling,
    unmapped.row_count,
    alias AS nearest_alias,
    target AS suggested_country,
    distance::INT AS distance
FROM unmapped LEFT JOIN near USING (spelling)
