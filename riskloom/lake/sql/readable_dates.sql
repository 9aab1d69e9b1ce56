-- Every date text in the feeds that names an existing day, with its format.
SELECT text, day, date_format
FROM (
    SELECT text, date_format, try(CASE date_format
        WHEN 'yyyy-MM-dd' THEN make_date(part[1], part[2], part[3])
        WHEN 'd/M/yyyy' THEN make_date(part[3], part[2], part[1])
        WHEN 'd/M/yy' THEN make_date(2000 + part[3], part[2], part[1])
    END) AS day
    FROM (
        SELECT
            text,
            TRY_CAST(regexp_extract_all(text, '[0-9]+') AS BIGINT[]) AS part,
            CASE
                WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN 'yyyy-MM-dd'
                WHEN regexp_full_match(text, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') THEN 'd/M/yyyy'
                WHEN regexp_full_match(text, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} *') THEN 'd/M/yy'
            END AS date_format
        FROM (
            SELECT loan_start_date AS text FROM loan_daily
            UNION SELECT snapshot_date FROM loan_daily
            UNION SELECT snapshot_date FROM customer_attributes
            UNION SELECT snapshot_date FROM customer_financials
            UNION SELECT snapshot_date FROM clickstream
        )
    )
)
WHERE day >= DATE '0001-01-01'
