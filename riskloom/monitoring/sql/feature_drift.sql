-- uses: feature_values
WITH months AS (
    SELECT feature_name, date_trunc('month', prediction_date)::DATE AS prediction_month,
        count(value) AS value_count, list(value) FILTER (value IS NOT NULL) AS recent
    FROM feature_values WHERE prediction_date >= DATE '2024-01-01' GROUP BY 1, 2
), baselines AS (
    SELECT feature_name, list(value) AS base, min(value) AS lo, max(value) AS hi
    FROM feature_values WHERE prediction_date < DATE '2024-01-01' AND value IS NOT NULL GROUP BY 1
), shares AS (
    SELECT feature_name, prediction_month, value_count, hi > lo AND value_count > 0 AS comparable,
        coalesce(nullif(len([
            x FOR x IN recent IF least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) = bin
        ]) / len(recent), 0), 0.0001) AS a,
        coalesce(nullif(len([
            x FOR x IN base IF least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) = bin
        ]) / len(base), 0), 0.0001) AS e
    FROM months LEFT JOIN baselines USING (feature_name), range(10) AS bins(bin)
)
SELECT
    feature_name, prediction_month, value_count, sum((a - e) * ln(a / e)) FILTER (comparable) AS psi,
    CASE WHEN psi < 0.1 THEN 'No Drift' WHEN psi < 0.2 THEN 'Warning'
        WHEN psi IS NOT NULL THEN 'Critical Drift' END AS drift_status
FROM shares GROUP BY feature_name, prediction_month, value_count
