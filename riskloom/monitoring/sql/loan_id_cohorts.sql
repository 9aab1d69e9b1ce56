SELECT
    model_id, inference_date, cohort,
    CASE WHEN cohort NOT LIKE '0000%' THEN TRY_CAST(replace(cohort, '_', '-') AS DATE) END AS start_date,
    count(*) AS row_count, count(DISTINCT loan_id) AS loan_count
FROM (
    SELECT *, coalesce(nullif(regexp_extract(loan_id, '_([0-9]{4}_[0-9]{2}_[0-9]{2})$', 1), ''), 'none') AS cohort
    FROM model_predictions
)
GROUP BY model_id, inference_date, cohort
