-- The financials with numbers and dates read.
-- uses: readable_dates
SELECT
    customer_id, type_of_loan, credit_history_age, credit_mix, payment_of_min_amount, payment_behaviour,
    annual_income AS income_text, monthly_inhand_salary AS salary_text,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['num_bank_accounts', 'num_credit_card', 'num_of_loan', 'delay_from_due_date',
                 'num_of_delayed_payment']),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)) AS INTEGER),
    TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['annual_income', 'monthly_inhand_salary', 'interest_rate', 'changed_credit_limit',
                 'num_credit_inquiries', 'outstanding_debt', 'credit_utilization_ratio',
                 'total_emi_per_month', 'amount_invested_monthly', 'monthly_balance']),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE),
    (SELECT day FROM readable_dates WHERE text = feed.snapshot_date) AS snapshot_date
FROM customer_financials AS feed
