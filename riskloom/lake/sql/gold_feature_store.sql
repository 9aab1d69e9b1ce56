-- uses: loan_applications, silver_attributes, silver_financials, silver_clickstream
WITH attributes AS (
    SELECT l.*, age_capped, coalesce(occupation IN (
        'LAWYER', 'DOCTOR', 'ACCOUNTANT', 'MANAGER', 'SCIENTIST', 'ARCHITECT', 'TEACHER', 'ENGINEER', 'DEVELOPER',
        'MEDIA_MANAGER', 'JOURNALIST'
    ), false)::INTEGER AS is_pmet
    FROM loan_applications l
    JOIN silver_attributes a ON a.customer_id = l.customer_id AND a.snapshot_date <= l.snapshot_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, l.customer_id, l.snapshot_date
        ORDER BY a.snapshot_date DESC, age_capped DESC, is_pmet DESC
    )
), financials AS (
    SELECT
        l.*, num_bank_accounts, num_credit_card, num_of_loan, delay_from_due_date, num_of_delayed_payment,
        annual_income, monthly_inhand_salary, interest_rate, changed_credit_limit, num_credit_inquiries,
        outstanding_debt, credit_utilization_ratio, total_emi_per_month, amount_invested_monthly,
        monthly_balance,
        outstanding_debt / monthly_inhand_salary AS debt_to_salary,
        total_emi_per_month / monthly_inhand_salary AS emi_to_salary,
        monthly_inhand_salary - total_emi_per_month AS repayment_ability
    FROM loan_applications l
    JOIN silver_financials f ON f.customer_id = l.customer_id AND f.snapshot_date <= l.snapshot_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, l.customer_id, l.snapshot_date
        ORDER BY f.snapshot_date DESC,
            amount_invested_monthly DESC, annual_income DESC, changed_credit_limit DESC,
            credit_utilization_ratio DESC, debt_to_salary DESC, delay_from_due_date DESC,
            emi_to_salary DESC, interest_rate DESC, monthly_balance DESC, monthly_inhand_salary DESC,
            num_bank_accounts DESC, num_credit_card DESC, num_credit_inquiries DESC,
            num_of_delayed_payment DESC, num_of_loan DESC, outstanding_debt DESC, repayment_ability DESC,
            total_emi_per_month DESC
    )
), clicks AS (
    SELECT l.*, avg(COLUMNS('^(fe_.*)')) AS 'avg_\1_last_6m', count(c.snapshot_date) AS clickstream_snapshot_count
    FROM loan_applications l
    LEFT JOIN silver_clickstream c
        ON c.customer_id = l.customer_id AND c.snapshot_date BETWEEN l.snapshot_date - 180 AND l.snapshot_date
    GROUP BY loan_id, l.customer_id, l.snapshot_date
)
FROM loan_applications
LEFT JOIN attributes USING (loan_id, customer_id, snapshot_date)
LEFT JOIN financials USING (loan_id, customer_id, snapshot_date)
JOIN clicks USING (loan_id, customer_id, snapshot_date)
