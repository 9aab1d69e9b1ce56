-- uses: feature_values, rollback_severity
WITH versions AS (
    SELECT model_id, version_id, intercept,
        row_number() OVER (PARTITION BY model_id ORDER BY training_date DESC, version_id DESC) AS recency
    FROM model_versions SEMI JOIN model_weights USING (version_id)
    WHERE model_type = 'logistic_regression'
    QUALIFY recency <= 2
), rolled_back AS (
    SELECT model_id, max(inference_month) AS since
    FROM rollback_severity SEMI JOIN (FROM versions WHERE recency = 2) USING (model_id)
    GROUP BY model_id HAVING arg_max(roll_back, inference_month)
), scores AS (
    SELECT model_id, loan_id, prediction_date, version_id, recency,
        intercept + sum(weight * (coalesce(value, fill_value) - mean_value) / std_value) AS log_odds
    FROM (SELECT loan_id, prediction_date, w.* FROM labelled_loans, (FROM versions JOIN model_weights USING (version_id)) w)
    LEFT JOIN (SELECT loan_id, feature_name, value FROM feature_values) USING (loan_id, feature_name)
    GROUP BY model_id, loan_id, prediction_date, version_id, recency, intercept
)
SELECT
    held.model_id, held.loan_id, held.version_id,
    1 / (1 + exp(-held.log_odds)) AS prediction_proba, (held.log_odds > 0)::INTEGER AS prediction_label,
    CASE WHEN held.recency = 2 THEN 1 / (1 + exp(-deployed.log_odds)) END AS replaced_proba,
    active.version_id AS active_version_id
FROM (FROM scores WHERE recency = 1) deployed
LEFT JOIN rolled_back USING (model_id)
JOIN scores held ON held.model_id = deployed.model_id AND held.loan_id = deployed.loan_id
    AND held.recency = CASE WHEN deployed.prediction_date >= since THEN 2 ELSE 1 END
JOIN versions active ON active.model_id = deployed.model_id AND active.recency = CASE WHEN since IS NULL THEN 1 ELSE 2 END
