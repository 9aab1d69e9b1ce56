-- uses: roc_curve
SELECT model_id, threshold, true_positives + false_positives AS flagged_count,
    true_positives / flagged_count AS precision, coalesce(tpr, 0) AS recall
FROM roc_curve
