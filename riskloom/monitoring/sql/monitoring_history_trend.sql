-- uses: monthly_model_monitoring
SELECT
    model_id, metric, count(*) AS month_count, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month,
    list(value ORDER BY snapshot_month)[1] AS first_metric, list(value ORDER BY snapshot_month)[-1] AS last_metric,
    last_metric - first_metric AS metric_change,
    CASE sign(round(metric_change, 9)) WHEN 1 THEN 'Improving' WHEN -1 THEN 'Degrading' WHEN 0 THEN 'Stable' END
        AS direction
FROM monthly_model_monitoring UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, accuracy, f1_score))
GROUP BY model_id, metric
