SELECT
    version_id, model_id,
    coalesce(oot_roc_auc >= 0.8, false) AS oot_ok,
    coalesce(round(oot_roc_auc - test_roc_auc, 9) BETWEEN -0.03 AND 0.03, false) AS stable_ok,
    coalesce(round(train_roc_auc - val_roc_auc, 9) < 0.05, false) AS overfit_ok,
    oot_ok AND stable_ok AND overfit_ok AS deployable
FROM model_versions
