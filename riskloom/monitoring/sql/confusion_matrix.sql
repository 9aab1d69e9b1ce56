-- uses: labelled_scores
SELECT
    model_id, actual AS actual_label, predicted AS prediction_label,
    count(*) FILTER (label = actual AND s.prediction_label = predicted) AS sample_count,
    100 * sample_count / count(*) AS percent_of_total
FROM labelled_scores s, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
GROUP BY model_id, actual, predicted
