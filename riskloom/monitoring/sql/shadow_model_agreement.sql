-- uses: monthly_scores
WITH kept AS (
    FROM monthly_scores
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_id, loan_id, inference_date ORDER BY inference_timestamp DESC, prediction_proba DESC
    )
)
SELECT
    a.model_id AS model_a, b.model_id AS model_b, a.inference_month, count(*) AS match_count,
    count(*) FILTER (a.prediction_label > b.prediction_label) AS only_a_defaults,
    count(*) FILTER (a.prediction_label < b.prediction_label) AS only_b_defaults,
    avg((a.prediction_label = b.prediction_label)::INTEGER) AS agreement_rate,
    avg(abs(a.prediction_proba - b.prediction_proba)) AS mean_abs_gap,
    max(abs(a.prediction_proba - b.prediction_proba)) AS max_abs_gap
FROM kept a JOIN kept b ON a.loan_id = b.loan_id AND a.inference_date = b.inference_date AND a.model_id < b.model_id
GROUP BY ALL
