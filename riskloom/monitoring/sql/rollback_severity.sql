-- uses: monthly_performance, newest_versions
SELECT
    model_id, inference_month, roc_auc, oot_roc_auc AS baseline_auc,
    (oot_roc_auc - roc_auc) / nullif(oot_roc_auc, 0) AS auc_drop,
    CASE WHEN round(auc_drop, 9) < 0.05 THEN 'low' WHEN round(auc_drop, 9) < 0.1 THEN 'medium'
        WHEN round(auc_drop, 9) <= 0.15 THEN 'high' WHEN auc_drop IS NOT NULL THEN 'critical' END AS severity,
    coalesce(severity IN ('high', 'critical') OR round(roc_auc, 9) < 0.7, false) AS roll_back
FROM monthly_performance LEFT JOIN newest_versions USING (model_id)
