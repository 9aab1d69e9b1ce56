-- uses: linear_scores
SELECT loan_id, customer_id, model_id, version_id, prediction_proba, prediction_label, label AS actual_label
FROM linear_scores WHERE is_newest
