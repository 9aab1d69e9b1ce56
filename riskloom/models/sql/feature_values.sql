-- One row per labelled loan and numeric feature.
SELECT loan_id, prediction_date, feature_name, value::DOUBLE AS value
FROM labelled_loans UNPIVOT INCLUDE NULLS (value FOR feature_name IN (
    credit_history_months, age, monthly_inhand_salary, loan_amt, tenure, interest_rate, fe_10_mean,
    fe_10_std, savings_ratio, dti, num_bank_accounts, num_credit_card, amount_invested_monthly
))
