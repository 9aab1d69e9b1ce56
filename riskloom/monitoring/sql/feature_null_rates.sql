SELECT
    feature_name, period, count(*) AS loan_count, count(*) FILTER (missing) AS null_count,
    null_count / loan_count AS null_rate, 10 * null_count > loan_count AS over_limit
FROM (
    SELECT
        unnest(['all', coalesce(strftime(prediction_date, '%Y-%m'), 'undated')]) AS period,
        COLUMNS(* EXCLUDE (loan_id, customer_id, prediction_date, observation_date, label)) IS NULL
    FROM labelled_loans
) UNPIVOT (missing FOR feature_name IN (COLUMNS(* EXCLUDE (period))))
GROUP BY feature_name, period
