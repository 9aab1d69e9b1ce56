-- uses: monthly_scores
SELECT
    model_id, inference_month, lower_edge || '-' || (lower_edge + 0.2) AS band,
    count(*) FILTER (prediction_proba > lower_edge AND prediction_proba <= lower_edge + 0.2) AS band_count,
    band_count / nullif(count(*) FILTER (prediction_proba > 0), 0) AS band_share,
    avg(prediction_proba) AS mean_proba, stddev_samp(prediction_proba) AS std_proba
FROM monthly_scores, unnest([0.0, 0.2, 0.4, 0.6, 0.8]) AS bands(lower_edge)
GROUP BY model_id, inference_month, lower_edge
