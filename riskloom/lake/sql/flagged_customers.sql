-- uses: typed_attributes, typed_financials, typed_loans
SELECT customer_id, coalesce(bool_or(COLUMNS('_flag$')), false)::INTEGER
FROM (
    SELECT customer_id, age < 18 OR age > 100 AS age_flag,
        ssn IS NULL OR NOT regexp_full_match(trim(ssn, ' '), '[0-9]{3}-[0-9]{2}-[0-9]{4}') AS ssn_flag
    FROM typed_attributes
    UNION ALL BY NAME
    SELECT customer_id, annual_income < 0 OR monthly_inhand_salary < 0 OR outstanding_debt < 0 AS financials_flag
    FROM typed_financials
    UNION ALL BY NAME
    SELECT customer_id, loan_amt < 0 OR due_amt < 0 OR paid_amt < 0 OR overdue_amt < 0 AS loan_flag
    FROM typed_loans
)
WHERE customer_id IS NOT NULL AND (age_flag OR ssn_flag OR financials_flag OR loan_flag)
GROUP BY customer_id
