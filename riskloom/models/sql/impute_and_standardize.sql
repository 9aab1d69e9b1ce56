-- uses: feature_values
WITH cells AS (
    SELECT *, coalesce(prediction_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01', false) AS is_train
    FROM feature_values
), filled AS (
    SELECT loan_id, is_train, feature_name, coalesce(value, middle) AS value
    FROM cells
    LEFT JOIN (SELECT feature_name, median(value) AS middle FROM cells WHERE is_train GROUP BY 1) USING (feature_name)
), moments AS (
    SELECT feature_name, avg(value) AS mean,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS deviation
    FROM filled WHERE is_train GROUP BY 1
)
FROM (
    SELECT loan_id, is_train, feature_name, (value - mean) / deviation AS scaled
    FROM filled LEFT JOIN moments USING (feature_name)
) PIVOT (max(scaled) FOR feature_name IN (
    credit_history_months, age, monthly_inhand_salary, loan_amt, tenure, interest_rate, fe_10_mean,
    fe_10_std, savings_ratio, dti, num_bank_accounts, num_credit_card, amount_invested_monthly
))
