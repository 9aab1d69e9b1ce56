-- uses: monthly_model_monitoring, newest_versions
WITH graded AS (
    SELECT
        model_id, snapshot_month, total_samples, roc_auc, accuracy,
        CASE WHEN roc_auc IS NULL THEN 'UNKNOWN' WHEN round(roc_auc, 9) < 0.75 THEN 'CRITICAL'
            WHEN round(roc_auc, 9) < 0.8 OR round(1 - roc_auc / nullif(oot_roc_auc, 0), 9) > 0.05 THEN 'WARNING'
            ELSE 'OK' END AS auc_status,
        CASE WHEN round(accuracy, 9) < 0.7 THEN 'CRITICAL'
            WHEN round(accuracy, 9) < 0.75 OR round(1 - accuracy / nullif(oot_accuracy, 0), 9) > 0.05 THEN 'WARNING'
            ELSE 'OK' END AS accuracy_status,
        CASE WHEN 'CRITICAL' IN (auc_status, accuracy_status) THEN 'CRITICAL'
            WHEN 'WARNING' IN (auc_status, accuracy_status) THEN 'WARNING' END AS worst
    FROM monthly_model_monitoring LEFT JOIN newest_versions USING (model_id)
    QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY model_id)
)
SELECT
    * EXCLUDE (worst),
    CASE worst WHEN 'CRITICAL' THEN 'retrain' WHEN 'WARNING' THEN 'active_monitoring' ELSE 'monitor' END AS action,
    concat_ws(',', CASE auc_status WHEN worst THEN 'roc_auc' END, CASE accuracy_status WHEN worst THEN 'accuracy' END)
        AS alerts
FROM graded
