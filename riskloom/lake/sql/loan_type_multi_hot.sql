-- uses: typed_financials
WITH vocabulary AS (
    SELECT DISTINCT trim(piece, ' ') AS term
    FROM (SELECT unnest(string_split_regex(type_of_loan, ' and |,')) AS piece FROM customer_financials)
    WHERE contains(piece, 'Loan')
), encoded AS (
    SELECT
        list,
        string_agg(CASE WHEN present THEN '1' ELSE '0' END, '' ORDER BY term) AS multi_hot,
        string_agg(term, '|' ORDER BY term) FILTER (present) AS loan_types
    FROM (
        SELECT list, term,
            regexp_matches(list, '(^|[^A-Za-z0-9_])' || regexp_escape(term) || '($|[^A-Za-z0-9_])') AS present
        FROM (SELECT DISTINCT coalesce(type_of_loan, '') AS list FROM customer_financials), vocabulary
    )
    GROUP BY list
)
SELECT
    customer_id, snapshot_date, coalesce(multi_hot, '') AS multi_hot, coalesce(loan_types, '') AS loan_types,
    CASE WHEN trim(type_of_loan, ' ') NOT IN ('', 'Not Specified') THEN 1 ELSE 0 END AS has_any_loan
FROM typed_financials LEFT JOIN encoded ON list = coalesce(type_of_loan, '')
