-- uses: monthly_performance
SELECT model_id, inference_month, roc_auc, precision, recall, CASE
    WHEN round(roc_auc, 9) < 0.65 OR round(precision, 9) < 0.5 OR round(recall, 9) < 0.4 THEN 'red'
    WHEN round(roc_auc, 9) > 0.7 AND round(precision, 9) > 0.6 AND round(recall, 9) > 0.5 THEN 'green'
    ELSE 'yellow'
END AS health
FROM monthly_performance
