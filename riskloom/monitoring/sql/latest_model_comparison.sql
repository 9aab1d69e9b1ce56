-- uses: monthly_model_monitoring
SELECT
    model_id, snapshot_month, total_samples, roc_auc, accuracy, f1_score, precision, recall,
    CASE WHEN roc_auc IS NOT NULL THEN dense_rank() OVER (ORDER BY round(roc_auc, 9) DESC) END::INTEGER AS auc_rank,
    roc_auc IS NOT NULL AND row_number() OVER (ORDER BY round(roc_auc, 9) DESC, model_id) = 1 AS recommended,
    coalesce(round(roc_auc, 9) < 0.75, false) AS auc_alert, round(accuracy, 9) < 0.7 AS accuracy_alert,
    round(f1_score, 9) < 0.6 AS f1_alert
FROM monthly_model_monitoring
WHERE snapshot_month = (SELECT max(snapshot_month) FROM monthly_model_monitoring)
