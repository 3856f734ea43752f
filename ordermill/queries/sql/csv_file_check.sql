SELECT
    headers.file_name,
    usable,
    array_to_string(
        [name FOR name IN required IF NOT list_contains(header, name)], ','
    ) AS missing_columns,
    len(header) - len([name FOR name IN header IF name IN required]) AS extra_columns,
    count(record_no) AS records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
FROM headers
LEFT JOIN lines ON lines.file_name = headers.file_name AND record_no > 0
GROUP BY headers.file_name, usable, header, required
