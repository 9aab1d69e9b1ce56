-- uses: routed_financials
SELECT
    *,
    coalesce(annual_income >= 10000, false) AS valid_annual_income,
    coalesce(monthly_inhand_salary BETWEEN 1000 AND 100000, false) AS valid_monthly_salary,
    coalesce(credit_utilization_ratio BETWEEN 0 AND 1, false) AS valid_credit_utilization,
    coalesce(interest_rate BETWEEN 0 AND 100, false) AS valid_interest_rate,
    coalesce(outstanding_debt >= 0, false) AS valid_outstanding_debt,
    coalesce(monthly_balance >= 0, false) AS valid_monthly_balance,
    coalesce(credit_mix IN ('BAD', 'GOOD', 'STANDARD'), false) AS valid_credit_mix,
    coalesce(payment_of_min_amount IN ('YES', 'NO'), false) AS valid_payment_of_min_amount,
    coalesce(regexp_full_match(payment_behaviour, '(HIGH|LOW)_SPENT_(SMALL|MEDIUM|LARGE)_VALUE_PAYMENTS'), false)
        AS valid_payment_behaviour
FROM (
    SELECT
        customer_id, snapshot_date, annual_income, monthly_inhand_salary, interest_rate, changed_credit_limit,
        num_credit_inquiries, outstanding_debt, credit_utilization_ratio,
        greatest(coalesce(COLUMNS(['total_emi_per_month', 'amount_invested_monthly']), 0), 0), monthly_balance,
        num_bank_accounts, num_credit_card, num_of_loan, delay_from_due_date, num_of_delayed_payment,
        upper(trim(nullif(credit_mix, '_'), ' ')) AS credit_mix, upper(trim(COLUMNS('^payment_'), ' '))
    FROM routed_financials
    WHERE outcome = 'kept'
)
