-- Every loan scored by every current linear version.
-- uses: linear_contributions, current_linear_versions
SELECT
    loan_id, customer_id, prediction_date, label, model_id, version_id, is_newest,
    intercept + coalesce(total, 0) AS log_odds,
    1 / (1 + exp(-log_odds)) AS prediction_proba, (log_odds > 0)::INTEGER AS prediction_label
FROM (FROM labelled_loans, current_linear_versions)
LEFT JOIN (SELECT loan_id, version_id, sum(contribution) AS total FROM linear_contributions GROUP BY ALL)
    USING (loan_id, version_id)
