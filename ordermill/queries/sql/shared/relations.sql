white_space AS (
    SELECT string_agg(chr(code::INT), '')
    FROM unnest(
        range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288]
    ) AS codes(code)
),

-- The export: every row, the valid ones, and the first valid one of each order.
export AS ($normalized_raw_orders),
valid AS (FROM export WHERE reason IS NULL),
clean AS (FROM valid QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)),
daily AS (SELECT order_date, count(*) AS orders, sum(amount) AS revenue FROM clean GROUP BY ALL),
outcomes AS (
    SELECT
        export.*,
        coalesce(export.reason, if(export.row_seq = clean.row_seq, 'kept', 'duplicate')) AS outcome,
        if(outcome = 'duplicate', clean.row_seq, NULL) AS kept_seq
    FROM export LEFT JOIN clean USING (order_id)
),

-- The export under the other two sets of rules.
round_last_clean AS (
    FROM export
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND unrounded > 0 AND status IN ('PAID', 'SHIPPED')
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)
),
strict_rows AS (
    SELECT
        row_seq,
        nullif(trim(raw_order_id, ' '), '') AS order_id,
        nullif(trim(raw_customer_id, ' '), '') AS customer_id,
        CASE
            WHEN coalesce(trim(raw_country, ' '), '') = '' THEN 'UNKNOWN'
            WHEN trim(raw_country, ' ') = country_text THEN country
            ELSE upper(replace(trim(raw_country, ' '), 'ß', 'SS'))
        END AS country,
        if(raw_order_date = date_text AND length(date_text) = 10, order_date, NULL) AS order_date,
        regexp_extract(
            replace(raw_amount, ',', ''),
            '^[\x00-\x20]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?)[\x00-\x20]*$$',
            1
        ) AS number,
        round(try_cast(number AS DECIMAL(33, 18)), 2)::DECIMAL(18, 2) AS strict_amount,
        upper(trim(raw_status, ' ')) AS status
    FROM export
),
strict_valid AS (
    SELECT row_seq, order_id, customer_id, country, order_date, strict_amount AS amount, status
    FROM strict_rows
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND strict_amount > 0 AND status IN ('PAID', 'SHIPPED')
),
strict_clean AS (FROM strict_valid QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)),

reissue AS ($normalized_reissued_orders),
reissue_clean AS (
    FROM reissue WHERE reason IS NULL QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)
),

-- The feed: each message once, the first valid one of each order, and the orders new to the export.
messages AS (SELECT DISTINCT * FROM order_feed),
feed AS ($normalized_messages),
feed_clean AS (
    FROM feed
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at, message_id) = 1
),
feed_new AS (FROM feed_clean WHERE order_id NOT IN (SELECT order_id FROM clean)),

-- Delivered files: their lines cut into fields, their headers, records and clean orders.
lines AS (
    SELECT
        file_name,
        record_no,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
        ] AS fields
    FROM (
        SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS record_no
        FROM (
            SELECT
                file_name,
                regexp_extract_all(
                    regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
                ) AS found
            FROM order_files
        )
    )
),
headers AS (
    SELECT
        order_files.file_name,
        coalesce(fields, []) AS header,
        ['order_id', 'customer_id', 'country', 'order_date', 'amount', 'status'] AS required,
        list_sort([name FOR name IN header IF name IN required]) = list_sort(required) AS usable
    FROM order_files
    LEFT JOIN lines ON lines.file_name = order_files.file_name AND record_no = 0
),
records AS (
    SELECT
        file_name,
        record_no,
        fields[list_position(header, 'order_id')] AS order_id,
        fields[list_position(header, 'customer_id')] AS customer_id,
        fields[list_position(header, 'country')] AS country,
        fields[list_position(header, 'order_date')] AS order_date,
        fields[list_position(header, 'amount')] AS amount,
        fields[list_position(header, 'status')] AS status
    FROM lines JOIN headers USING (file_name)
    WHERE usable AND record_no > 0
),
delivered AS ($normalized_records),
delivered_clean AS (
    FROM delivered
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, record_no) = 1
),

aliases AS (
    SELECT alias, min(target) AS target
    FROM (
        SELECT
            lower(replace(trim(spelling, (FROM white_space)), 'İ', 'i' || chr(775))) AS alias,
            upper(replace(trim(country, (FROM white_space)), 'ß', 'SS')) AS target
        FROM country_aliases
    )
    WHERE alias <> '' AND target <> ''
    GROUP BY alias
    HAVING count(DISTINCT target) = 1
)
