-- uses: labelled_scores
SELECT
    model_id, dimension, coalesce(name, 'Unknown') AS group_name, count(*) AS sample_count,
    avg(prediction_label) AS predicted_default_rate, avg(label) AS actual_default_rate,
    predicted_default_rate / nullif(any_value(overall), 0) AS rate_ratio
FROM (
    SELECT *, 'age' AS dimension, (10 * floor(age / 10))::BIGINT::VARCHAR AS name FROM labelled_scores
    UNION ALL SELECT *, 'occupation', occupation FROM labelled_scores
) JOIN (SELECT model_id, avg(prediction_label) AS overall FROM labelled_scores GROUP BY 1) USING (model_id)
GROUP BY 1, 2, 3
