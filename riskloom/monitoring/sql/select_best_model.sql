SELECT snapshot_date, 'test' AS criterion, version_id, model_id, test_roc_auc AS winning_auc,
    count(*) OVER (PARTITION BY snapshot_date) AS candidate_count
FROM model_versions WHERE test_roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY test_roc_auc DESC, model_id, version_id) = 1
UNION ALL
SELECT snapshot_date, 'validation', version_id, model_id, val_roc_auc, count(*) OVER (PARTITION BY snapshot_date)
FROM model_versions WHERE val_samples >= 100
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date ORDER BY val_roc_auc DESC, val_accuracy DESC, model_id, version_id
)
