-- uses: readable_dates
SELECT
    feed, column_name,
    CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing' ELSE coalesce(date_format, 'unreadable') END
        AS date_format,
    count(*) AS row_count,
    count(*) FILTER (day BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') AS valid_count,
    min(day) AS min_date, max(day) AS max_date
FROM (
    SELECT 'loan_daily' AS feed, 'loan_start_date' AS column_name, loan_start_date AS text FROM loan_daily
    UNION ALL SELECT 'loan_daily', 'snapshot_date', snapshot_date FROM loan_daily
    UNION ALL SELECT 'customer_attributes', 'snapshot_date', snapshot_date FROM customer_attributes
    UNION ALL SELECT 'customer_financials', 'snapshot_date', snapshot_date FROM customer_financials
    UNION ALL SELECT 'clickstream', 'snapshot_date', snapshot_date FROM clickstream
) LEFT JOIN readable_dates USING (text)
GROUP BY 1, 2, 3
