-- The batch of predictions that each model's labels of each day are matched to.
-- uses: gold_label_store
SELECT model_id, snapshot_date, inference_date, match_rule
FROM (
    SELECT snapshot_date, 1 AS preference, 'offset' AS match_rule,
        (snapshot_date - INTERVAL 6 MONTH)::DATE AS inference_date
    FROM gold_label_store
    UNION SELECT snapshot_date, 2, 'loan_id',
        TRY_CAST(replace(regexp_extract(loan_id, '_([0-9]{4}_[0-9]{2}_[0-9]{2})$', 1), '_', '-') AS DATE)
    FROM gold_label_store
    UNION SELECT snapshot_date, 3, 'same_day', snapshot_date FROM gold_label_store
) JOIN (SELECT DISTINCT model_id, inference_date FROM model_predictions) USING (inference_date)
QUALIFY row_number() OVER (PARTITION BY model_id, snapshot_date ORDER BY preference, inference_date) = 1
