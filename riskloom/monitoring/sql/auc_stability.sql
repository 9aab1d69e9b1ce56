-- uses: monthly_performance
SELECT model_id, count(roc_auc) AS month_count, avg(roc_auc) AS mean_auc, stddev_samp(roc_auc) AS std_auc,
    CASE WHEN round(std_auc, 9) < 0.05 THEN 'STABLE' ELSE 'UNSTABLE' END AS stability
FROM monthly_performance GROUP BY model_id
