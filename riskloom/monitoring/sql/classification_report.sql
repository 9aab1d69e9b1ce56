-- uses: labelled_scores
WITH classes AS (
    SELECT
        model_id, report_row,
        coalesce(avg((label = class)::INTEGER) FILTER (prediction_label = class), 0) AS precision,
        coalesce(avg((prediction_label = class)::INTEGER) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
        count(*) FILTER (label = class) AS support
    FROM labelled_scores, (VALUES ('No Default', 0), ('Default', 1)) AS classes(report_row, class)
    GROUP BY model_id, report_row
)
FROM classes
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1
