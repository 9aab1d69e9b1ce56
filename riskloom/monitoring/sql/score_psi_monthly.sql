-- uses: monthly_scores
WITH months AS (
    SELECT model_id, inference_month, list(prediction_proba) AS scores,
        min(prediction_proba) AS lo, max(prediction_proba) AS hi
    FROM monthly_scores GROUP BY ALL
), baselines AS (
    SELECT model_id, scores AS base, lo AS base_lo, hi AS base_hi
    FROM months QUALIFY inference_month = min(inference_month) OVER (PARTITION BY model_id)
), shares AS (
    SELECT model_id, inference_month, base_hi > base_lo AS base_varies, hi > lo AS varies,
        coalesce(nullif(len([
            x FOR x IN scores IF least(greatest(floor(10 * (x - base_lo) / (base_hi - base_lo)), 0), 9) = bin
        ]) / len(scores), 0), 0.0001) AS a,
        coalesce(nullif(len([
            x FOR x IN scores IF least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) = bin
        ]) / len(scores), 0), 0.0001) AS own,
        coalesce(nullif(len([
            x FOR x IN base IF least(greatest(floor(10 * (x - base_lo) / (base_hi - base_lo)), 0), 9) = bin
        ]) / len(base), 0), 0.0001) AS e
    FROM months JOIN baselines USING (model_id), range(10) AS bins(bin)
)
SELECT
    model_id, inference_month,
    sum((a - e) * ln(a / e)) FILTER (base_varies) AS psi,
    sum((own - e) * ln(own / e)) FILTER (base_varies AND varies) AS psi_own_edges,
    CASE WHEN psi < 0.1 THEN 'No Drift' WHEN psi < 0.2 THEN 'Warning'
        WHEN psi IS NOT NULL THEN 'Critical Drift' END AS drift_status
FROM shares GROUP BY model_id, inference_month
