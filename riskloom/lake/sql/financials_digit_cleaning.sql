-- uses: readable_dates
SELECT
    customer_id, day AS snapshot_date,
    TRY_CAST(regexp_replace(COLUMNS('^(num_|delay_)'), '[^0-9]', '', 'g') AS INTEGER),
    TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['annual_income', 'monthly_inhand_salary', 'outstanding_debt', 'total_emi_per_month',
                 'amount_invested_monthly', 'monthly_balance', 'changed_credit_limit', 'interest_rate',
                 'credit_utilization_ratio']),
        '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE),
    CASE WHEN trim(COLUMNS('^(credit_mix|payment_)'), ' ') NOT IN ('_______', '_', 'NM', '!@9#%8')
        THEN COLUMNS('^(credit_mix|payment_)') END
FROM customer_financials LEFT JOIN readable_dates ON text = snapshot_date
