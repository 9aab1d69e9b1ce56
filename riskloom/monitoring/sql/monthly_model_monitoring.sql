-- uses: gold_label_store
WITH pairs AS (
    SELECT model_id, date_trunc('month', snapshot_date)::DATE AS snapshot_month, label, prediction_label, prediction_proba
    FROM gold_label_store JOIN model_predictions USING (loan_id, customer_id)
    WHERE date_diff('month', inference_date, snapshot_date) = 6
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_id, loan_id, customer_id, snapshot_date
        ORDER BY inference_timestamp DESC, prediction_proba DESC
    )
)
SELECT
    model_id, snapshot_month, count(*) AS total_samples,
    count(*) FILTER (label = 1 AND prediction_label = 1) AS true_positives,
    count(*) FILTER (label = 0 AND prediction_label = 1) AS false_positives,
    count(*) FILTER (label = 0 AND prediction_label = 0) AS true_negatives,
    count(*) FILTER (label = 1 AND prediction_label = 0) AS false_negatives,
    avg((label = prediction_label)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction_label = 1), 0) AS precision,
    coalesce(avg(prediction_label) FILTER (label = 1), 0) AS recall,
    coalesce(2 * sum(label * prediction_label) / nullif(sum(label + prediction_label), 0), 0) AS f1_score,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    avg(prediction_proba) AS mean_proba, median(prediction_proba) AS median_proba,
    stddev_pop(prediction_proba) AS std_proba, min(prediction_proba) AS min_proba, max(prediction_proba) AS max_proba
FROM (
    SELECT *, rank() OVER (PARTITION BY model_id, snapshot_month ORDER BY prediction_proba)
        + (count(*) OVER (PARTITION BY model_id, snapshot_month, prediction_proba) - 1) / 2 AS midrank
    FROM pairs
)
GROUP BY model_id, snapshot_month
