-- uses: routed_financials
SELECT customer_id, snapshot_date, 'annual_income' AS rule, annual_income AS rejected_value,
    income_text AS rejected_text
FROM routed_financials WHERE outcome = 'quarantine_income'
UNION ALL
SELECT customer_id, snapshot_date, 'monthly_inhand_salary', monthly_inhand_salary, salary_text
FROM routed_financials WHERE outcome = 'quarantine_salary'
