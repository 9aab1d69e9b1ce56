-- uses: roc_curve
SELECT
    model_id, percent::INTEGER AS fpr_percent,
    coalesce(max(tpr) FILTER (100 * false_positives <= percent * negative_count), 0) AS tpr,
    positive_count, negative_count
FROM (
    SELECT *, max(true_positives) OVER model AS positive_count, max(false_positives) OVER model AS negative_count
    FROM roc_curve WINDOW model AS (PARTITION BY model_id)
), range(101) AS grid(percent)
WHERE positive_count > 0 AND negative_count > 0
GROUP BY model_id, percent, positive_count, negative_count
