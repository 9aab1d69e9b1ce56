-- uses: valid_loans, typed_financials
SELECT
    loan_id, l.customer_id, loan_start_date, prediction_date, snapshot_date AS financials_date,
    (prediction_date - snapshot_date)::INTEGER AS staleness_days,
    annual_income, monthly_inhand_salary, outstanding_debt
FROM (SELECT *, (loan_start_date + INTERVAL 3 MONTH)::DATE AS prediction_date FROM valid_loans) l
LEFT JOIN (FROM typed_financials WHERE snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') f
    ON f.customer_id = l.customer_id AND snapshot_date <= prediction_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, l.customer_id, loan_start_date
    ORDER BY snapshot_date DESC, annual_income DESC, monthly_inhand_salary DESC, outstanding_debt DESC
)
