-- uses: gold_label_store, chosen_batches, match_matured_predictions
SELECT *, CASE WHEN inference_date IS NULL THEN 'no_batch' ELSE 'no_match' END AS problem
FROM (
    FROM (SELECT DISTINCT model_id FROM model_predictions), (SELECT DISTINCT snapshot_date FROM gold_label_store)
    EXCEPT SELECT model_id, snapshot_date FROM match_matured_predictions
) LEFT JOIN chosen_batches USING (model_id, snapshot_date)
