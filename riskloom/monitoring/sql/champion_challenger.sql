WITH scores AS (
    SELECT model_id, loan_id, prediction_proba, label
    FROM model_predictions JOIN labelled_loans USING (loan_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_id, loan_id ORDER BY inference_timestamp DESC, prediction_proba DESC
    )
), shared AS (
    SELECT own.*, other.model_id AS rival
    FROM scores own JOIN scores other ON own.loan_id = other.loan_id AND own.model_id <> other.model_id
), aucs AS (
    SELECT model_id, rival, count(*) AS loan_count,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_id, rival ORDER BY prediction_proba)
            + (count(*) OVER (PARTITION BY model_id, rival, prediction_proba) - 1) / 2 AS midrank
        FROM shared
    )
    GROUP BY model_id, rival
)
SELECT
    a.model_id AS champion_id, b.model_id AS challenger_id, a.loan_count,
    a.roc_auc AS champion_auc, b.roc_auc AS challenger_auc, b.roc_auc - a.roc_auc AS auc_gain,
    CASE WHEN round(auc_gain, 9) > 0.02 THEN 'proceed' WHEN round(auc_gain, 9) < -0.02 THEN 'investigate'
        WHEN auc_gain IS NOT NULL THEN 'review' END AS decision
FROM aucs a JOIN aucs b ON a.model_id = b.rival AND a.rival = b.model_id
