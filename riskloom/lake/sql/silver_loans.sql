-- uses: typed_loans
SELECT *, coalesce(snapshot_date - first_missed_date, 0)::INTEGER AS dpd
FROM (
    SELECT
        loan_id, customer_id, loan_start_date, snapshot_date, tenure, installment_num AS mob,
        loan_amt, due_amt, paid_amt, overdue_amt, balance,
        coalesce(loan_amt > 0, false) AS valid_loan_amt, coalesce(due_amt >= 0, false) AS valid_due_amt,
        coalesce(paid_amt >= 0, false) AS valid_paid_amt, coalesce(overdue_amt >= 0, false) AS valid_overdue_amt,
        coalesce(balance >= 0, false) AS valid_balance,
        CASE WHEN due_amt > 0 AND overdue_amt IS NOT NULL
            THEN greatest(least(ceil(overdue_amt / due_amt), 1200), -1200) ELSE 0 END::INTEGER AS installments_missed,
        CASE WHEN installments_missed > 0 THEN (snapshot_date - to_months(installments_missed))::DATE END
            AS first_missed_date
    FROM typed_loans
    WHERE regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+')
        AND snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
)
