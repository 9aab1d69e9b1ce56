-- uses: typed_financials
SELECT
    customer_id, snapshot_date,
    total_emi_per_month / nullif(monthly_inhand_salary, 0) AS dti,
    amount_invested_monthly / nullif(monthly_inhand_salary, 0) AS savings_ratio,
    outstanding_debt / nullif(annual_income, 0) AS debt_to_annual_income,
    CASE WHEN monthly_inhand_salary > 0 THEN outstanding_debt / monthly_inhand_salary END AS debt_to_salary,
    CASE WHEN monthly_inhand_salary > 0 THEN total_emi_per_month / monthly_inhand_salary END AS emi_to_salary,
    monthly_inhand_salary - total_emi_per_month AS repayment_ability,
    monthly_inhand_salary - total_emi_per_month - amount_invested_monthly AS monthly_surplus
FROM typed_financials
