-- uses: labelled_scores
SELECT DISTINCT
    model_id, prediction_proba AS threshold,
    (sum(label) OVER at_least)::BIGINT AS true_positives, (sum(1 - label) OVER at_least)::BIGINT AS false_positives,
    true_positives / nullif(sum(label) OVER model, 0) AS tpr,
    false_positives / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM labelled_scores
WINDOW model AS (PARTITION BY model_id), at_least AS (PARTITION BY model_id ORDER BY prediction_proba DESC)
