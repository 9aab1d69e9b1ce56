-- uses: gold_label_store, silver_loans, typed_loans
SELECT
    alternative, date_trunc('month', snapshot_date)::DATE AS snapshot_month, count(*) AS label_count,
    count(*) FILTER (label = 1) AS current_defaults, count(*) FILTER (other) AS alternative_defaults,
    count(*) FILTER (label = 0 AND other) AS newly_default, count(*) FILTER (label = 1 AND NOT other) AS newly_clear
FROM (
    SELECT *, '60dpd_6mob' AS alternative, EXISTS (
        FROM silver_loans s
        WHERE s.loan_id = l.loan_id AND s.customer_id = l.customer_id AND s.snapshot_date = l.snapshot_date
            AND mob = 6 AND dpd >= 60
    ) AS other
    FROM gold_label_store l
    UNION ALL
    SELECT *, 'overdue_3_to_6', EXISTS (
        FROM typed_loans t WHERE t.loan_id = l.loan_id AND installment_num BETWEEN 3 AND 6 AND overdue_amt > 0
    )
    FROM gold_label_store l
)
GROUP BY 1, 2
