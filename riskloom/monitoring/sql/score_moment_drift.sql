-- uses: monthly_scores
SELECT
    *,
    coalesce(round(abs(mean_shift), 9) > 0.15, false) AS mean_drift,
    coalesce(round(abs(std_shift), 9) > 0.20, false) AS std_drift
FROM (
    SELECT
        *,
        mean_proba / nullif(first(mean_proba) OVER in_time, 0) - 1 AS mean_shift,
        std_proba / nullif(first(std_proba) OVER in_time, 0) - 1 AS std_shift
    FROM (
        SELECT model_id, inference_month, avg(prediction_proba) AS mean_proba, stddev_pop(prediction_proba) AS std_proba
        FROM monthly_scores GROUP BY ALL
    )
    WINDOW in_time AS (PARTITION BY model_id ORDER BY inference_month)
)
