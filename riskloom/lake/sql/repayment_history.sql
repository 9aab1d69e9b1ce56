-- uses: typed_loans
SELECT
    loan_id, customer_id, count(*) AS row_count,
    sum(paid_amt) AS total_paid, sum(due_amt) AS total_due, sum(overdue_amt) AS total_overdue,
    CASE WHEN total_due > 0 THEN total_paid / total_due ELSE 1 END AS payment_ratio
FROM typed_loans
WHERE loan_id IS NOT NULL AND regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+') AND installment_num IN (0, 1, 2)
GROUP BY loan_id, customer_id
