-- The AUC is the Mann-Whitney statistic over mid-ranks.
-- uses: labelled_scores
SELECT
    model_id, inference_month, count(*) AS sample_count,
    avg(label) AS actual_default_rate, avg(prediction_label) AS predicted_default_rate,
    avg((label = prediction_label)::INTEGER) AS accuracy,
    coalesce(avg(label) FILTER (prediction_label = 1), 0) AS precision,
    coalesce(avg(prediction_label) FILTER (label = 1), 0) AS recall,
    coalesce(2 * sum(label * prediction_label) / nullif(sum(label + prediction_label), 0), 0) AS f1_score,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_id, inference_month ORDER BY prediction_proba)
        + (count(*) OVER (PARTITION BY model_id, inference_month, prediction_proba) - 1) / 2 AS midrank
    FROM labelled_scores
)
GROUP BY model_id, inference_month
