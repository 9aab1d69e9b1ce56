-- uses: labelled_scores
WITH measured AS (
    SELECT
        model_id, count(*) AS total_samples,
        avg((label = prediction_label)::INTEGER) AS accuracy,
        coalesce(avg(label) FILTER (prediction_label = 1), 0) AS precision,
        coalesce(avg(prediction_label) FILTER (label = 1), 0) AS recall,
        coalesce(2 * sum(label * prediction_label) / nullif(sum(label + prediction_label), 0), 0) AS f1_score,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_id ORDER BY prediction_proba)
            + (count(*) OVER (PARTITION BY model_id, prediction_proba) - 1) / 2 AS midrank
        FROM labelled_scores
    )
    GROUP BY model_id
), sides AS (
    SELECT model_id,
        list(prediction_proba) FILTER (inference_date >= DATE '2024-01-01') AS recent,
        list(prediction_proba) FILTER (inference_date < DATE '2024-01-01') AS earlier,
        list_min(earlier) AS lo, list_max(earlier) AS hi
    FROM labelled_scores GROUP BY model_id
), shares AS (
    SELECT model_id,
        coalesce(nullif(len([
            x FOR x IN recent IF least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) = bin
        ]) / len(recent), 0), 0.0001) AS a,
        coalesce(nullif(len([
            x FOR x IN earlier IF least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) = bin
        ]) / len(earlier), 0), 0.0001) AS e
    FROM sides, range(10) AS bins(bin)
    WHERE hi > lo AND len(recent) > 0
)
SELECT
    *,
    CASE WHEN round(psi, 9) < 0.1 THEN 'No Drift' WHEN round(psi, 9) < 0.2 THEN 'Warning'
        WHEN psi IS NOT NULL THEN 'Critical Drift' END AS drift_status,
    concat_ws(',',
        CASE WHEN round(roc_auc, 9) < 0.7 THEN 'roc_auc' END, CASE WHEN round(precision, 9) < 0.6 THEN 'precision' END,
        CASE WHEN round(recall, 9) < 0.5 THEN 'recall' END, CASE WHEN round(psi, 9) >= 0.2 THEN 'psi' END
    ) AS reasons,
    reasons <> '' AS retrain
FROM measured LEFT JOIN (SELECT model_id, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY 1) USING (model_id)
