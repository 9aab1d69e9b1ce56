-- uses: flagged_customers, typed_loans, typed_attributes, financials_with_history, clickstream_before_loan
WITH ledger AS (
    FROM typed_loans ANTI JOIN flagged_customers USING (customer_id)
), attributes AS (
    SELECT customer_id, snapshot_date, coalesce(age, quantile_disc(age, 0.5) OVER ()) AS age,
        CASE WHEN trim(occupation, ' ') NOT IN ('_______', '_') THEN occupation END AS occupation
    FROM typed_attributes ANTI JOIN flagged_customers USING (customer_id)
), financials AS (
    SELECT
        *,
        total_emi_per_month / nullif(monthly_inhand_salary, 0) AS dti,
        amount_invested_monthly / nullif(monthly_inhand_salary, 0) AS savings_ratio
    FROM (
        SELECT
            customer_id, snapshot_date, TRY_CAST(months_plural_only AS INTEGER) AS credit_history_months,
            CASE WHEN trim(credit_mix, ' ') NOT IN ('_______', '_', 'NM', '!@9#%8') THEN credit_mix END AS credit_mix,
            coalesce(
                COLUMNS('^(num_|interest_|monthly_|total_|amount_)'),
                quantile_disc(COLUMNS('^(num_|interest_|monthly_|total_|amount_)'), 0.5) OVER ()
            )
        FROM financials_with_history ANTI JOIN flagged_customers USING (customer_id)
    )
), loans AS (
    SELECT
        *,
        (loan_start_date + INTERVAL 3 MONTH)::DATE AS prediction_date,
        (loan_start_date + INTERVAL 6 MONTH)::DATE AS observation_date
    FROM (FROM clickstream_before_loan ANTI JOIN flagged_customers USING (customer_id))
    JOIN (
        SELECT
            loan_id, coalesce(bool_or(installment_num BETWEEN 3 AND 6 AND overdue_amt > 0), false)::INTEGER AS label,
            max(loan_amt) FILTER (installment_num = 0) AS loan_amt, max(tenure) FILTER (installment_num = 0) AS tenure
        FROM ledger GROUP BY loan_id HAVING bool_or(installment_num = 0)
    ) USING (loan_id)
), with_attributes AS (
    SELECT l.*, age, occupation
    FROM loans l JOIN attributes a ON a.customer_id = l.customer_id AND snapshot_date <= prediction_date
    WHERE snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, l.customer_id, loan_start_date ORDER BY snapshot_date DESC, age DESC, occupation DESC
    )
)
SELECT
    loan_id, l.customer_id, loan_start_date, prediction_date, observation_date, label, age, credit_history_months,
    tenure, num_bank_accounts, num_credit_card, credit_mix, occupation, monthly_inhand_salary, loan_amt,
    interest_rate, fe_10_mean, fe_10_std, savings_ratio, dti, amount_invested_monthly
FROM with_attributes l
LEFT JOIN (FROM financials WHERE snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') f
    ON f.customer_id = l.customer_id AND snapshot_date <= prediction_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id, l.customer_id, loan_start_date
    ORDER BY snapshot_date DESC, amount_invested_monthly DESC, credit_history_months DESC, credit_mix DESC, dti DESC,
        interest_rate DESC, monthly_inhand_salary DESC, num_bank_accounts DESC, num_credit_card DESC,
        savings_ratio DESC
)
