-- uses: labelled_scores
WITH ranges AS (
    FROM (SELECT model_id, min(prediction_proba) AS lo, max(prediction_proba) AS hi FROM labelled_scores GROUP BY 1),
        (VALUES ('all', 50), ('label_0', 30), ('label_1', 30)) AS series(series, k)
), counts AS (
    SELECT model_id, series,
        CASE WHEN hi = lo THEN 0 ELSE least(floor(k * (prediction_proba - lo) / (hi - lo)), k - 1) END::BIGINT AS bin,
        count(*) AS found
    FROM labelled_scores JOIN ranges USING (model_id)
    WHERE series IN ('all', 'label_' || label)
    GROUP BY ALL
)
SELECT model_id, series, bin::INTEGER AS bin, lo + bin * (hi - lo) / k AS lower_edge, coalesce(found, 0) AS sample_count
FROM (SELECT *, unnest(range(k)) AS bin FROM ranges) LEFT JOIN counts USING (model_id, series, bin)
