-- The rows of one source with the six order columns normalized. Beside them: the raw text, the
-- stripped text, the unrounded amount, the date's form and the first rule that the row fails.
WITH stripped AS (
    SELECT
        * RENAME (
            order_id AS raw_order_id, customer_id AS raw_customer_id, country AS raw_country,
            order_date AS raw_order_date, amount AS raw_amount, status AS raw_status
        ),
        nullif(trim(order_id, (FROM white_space)), '') AS order_id,
        nullif(trim(customer_id, (FROM white_space)), '') AS customer_id,
        nullif(trim(country, (FROM white_space)), '') AS country_text,
        nullif(trim(order_date, (FROM white_space)), '') AS date_text,
        nullif(trim(replace(amount, ',', ''), (FROM white_space)), '') AS amount_text,
        nullif(trim(status, (FROM white_space)), '') AS status_text
    FROM $source
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN date_text SIMILAR TO '.*0000.*' THEN NULL
            WHEN date_text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN '%Y-%m-%d'
            WHEN date_text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN '%m/%d/%Y'
            WHEN date_text SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN '%Y/%m/%d'
            WHEN date_text SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN '%d-%m-%Y'
        END AS date_format,
        CASE date_format
            WHEN '%Y-%m-%d' THEN try_strptime(date_text, '%Y-%m-%d')
            WHEN '%m/%d/%Y' THEN try_strptime(date_text, '%m/%d/%Y')
            WHEN '%Y/%m/%d' THEN try_strptime(date_text, '%Y/%m/%d')
            WHEN '%d-%m-%Y' THEN try_strptime(date_text, '%d-%m-%Y')
        END::DATE AS order_date,
        CASE WHEN amount_text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?' THEN
            try_cast(amount_text AS DECIMAL(33, 18))
        END AS unrounded,
        round(unrounded, 2)::DECIMAL(18, 2) AS amount,
        CASE
            WHEN country_text IS NULL THEN 'UNKNOWN'
            WHEN lower(country_text) IN ('us', 'usa', 'u.s.a', 'united states') THEN 'USA'
            WHEN lower(country_text) IN ('uk', 'u.k', 'united kingdom') THEN 'UK'
            WHEN lower(country_text) IN ('gh', 'ghana') THEN 'GHANA'
            ELSE upper(replace(country_text, 'ß', 'SS'))
        END AS country,
        upper(replace(status_text, 'ß', 'SS')) AS status
    FROM stripped
)
SELECT
    *,
    CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN order_date IS NULL THEN 'bad_date'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN amount <= 0 THEN 'amount_not_positive'
        WHEN status IS NULL OR status NOT IN ('PAID', 'SHIPPED') THEN 'bad_status'
    END AS reason
FROM parsed
