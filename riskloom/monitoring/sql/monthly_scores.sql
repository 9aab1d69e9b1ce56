-- Every prediction with the first day of its month.
SELECT *, date_trunc('month', inference_date)::DATE AS inference_month FROM model_predictions
