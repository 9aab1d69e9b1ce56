-- uses: valid_loans, typed_loans
SELECT
    *,
    (loan_start_date + INTERVAL 3 MONTH)::DATE AS prediction_date,
    (loan_start_date + INTERVAL 6 MONTH)::DATE AS observation_date,
    EXISTS (
        FROM typed_loans t WHERE t.loan_id = l.loan_id AND installment_num BETWEEN 3 AND 6 AND overdue_amt > 0
    )::INTEGER AS label,
    EXISTS (FROM typed_loans t WHERE t.loan_id = l.loan_id AND installment_num >= 6) AS is_mature
FROM valid_loans l
