-- uses: gold_label_store, chosen_batches
SELECT model_id, loan_id, customer_id, snapshot_date, inference_date, match_rule, label, prediction_proba, prediction_label
FROM gold_label_store
JOIN chosen_batches USING (snapshot_date)
JOIN model_predictions USING (model_id, inference_date, loan_id, customer_id)
