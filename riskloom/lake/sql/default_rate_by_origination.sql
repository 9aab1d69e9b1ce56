-- uses: silver_loans
SELECT
    date_trunc('month', loan_start_date)::DATE AS origination_month,
    count(DISTINCT loan) AS loan_count,
    count(DISTINCT loan) FILTER (mob = 6) AS matured_count,
    count(DISTINCT loan) FILTER (mob = 6 AND dpd >= 30) AS default_count,
    default_count / nullif(matured_count, 0) AS default_rate
FROM (SELECT *, (loan_id, customer_id, loan_start_date) AS loan FROM silver_loans)
WHERE loan_id IS NOT NULL AND loan_start_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
GROUP BY 1
