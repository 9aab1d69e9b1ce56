-- uses: monthly_performance, newest_versions
SELECT
    model_id, inference_month, metric, priority, metric_value,
    CASE metric WHEN 'roc_auc' THEN oot_roc_auc WHEN 'accuracy' THEN oot_accuracy END AS baseline_value,
    (baseline_value - metric_value) / nullif(baseline_value, 0) AS degradation,
    CASE WHEN metric_value IS NULL THEN 'UNKNOWN' WHEN round(metric_value, 9) < critical THEN 'CRITICAL'
        WHEN round(metric_value, 9) < warning OR round(degradation, 9) > 0.05 THEN 'WARNING' ELSE 'OK' END AS status
FROM (
    FROM monthly_performance
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (roc_auc, accuracy, f1_score, precision, recall))
)
JOIN (VALUES
    ('roc_auc', 'P0', 0.75, 0.80), ('accuracy', 'P1', 0.70, 0.75), ('f1_score', 'P2', NULL, 0.60),
    ('precision', 'P3', NULL, 0.60), ('recall', 'P3', NULL, 0.65)
) AS limits(metric, priority, critical, warning) USING (metric)
LEFT JOIN newest_versions USING (model_id)
