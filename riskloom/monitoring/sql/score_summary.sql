-- uses: monthly_scores
SELECT
    model_id, inference_month, count(*) AS prediction_count,
    count(*) FILTER (prediction_label = 1) AS predicted_defaults, avg(prediction_label) AS predicted_share,
    avg(prediction_proba) AS mean_proba, median(prediction_proba) AS median_proba,
    stddev_pop(prediction_proba) AS std_proba, min(prediction_proba) AS min_proba, max(prediction_proba) AS max_proba
FROM monthly_scores GROUP BY ALL
