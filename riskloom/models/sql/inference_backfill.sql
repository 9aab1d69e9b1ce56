-- uses: linear_scores
SELECT model_id, loan_id, customer_id, version_id, prediction_date AS inference_date, prediction_proba, prediction_label
FROM linear_scores s
WHERE prediction_date BETWEEN DATE '2024-05-01' AND DATE '2024-12-31' AND NOT EXISTS (
    FROM model_predictions p
    WHERE p.model_id = s.model_id AND date_trunc('month', p.inference_date) = date_trunc('month', s.prediction_date)
)
