SELECT
    version_id, oot_period::INTEGER AS oot_period, model_id, oot_auc,
    round(val_roc_auc - oot_auc, 9) AS degradation,
    CASE WHEN degradation > 0.05 THEN 'significant' WHEN degradation > 0.02 THEN 'moderate' ELSE 'stable' END
        AS degradation_level,
    round(oot_auc - earlier[-1], 9) AS auc_step,
    CASE WHEN auc_step > 0.01 THEN 'up' WHEN auc_step < -0.01 THEN 'down' WHEN auc_step IS NOT NULL THEN 'flat' END
        AS step_direction,
    CASE WHEN round(known[-1] - known[1], 9) < -0.05 THEN 'degrading'
        WHEN round(known[-1] - known[1], 9) > 0.02 THEN 'improving' ELSE 'stable' END AS overall_trend
FROM (
    SELECT *, [auc FOR auc IN oot_period_aucs IF auc IS NOT NULL] AS known,
        [auc FOR auc IN oot_period_aucs[1:oot_period - 1] IF auc IS NOT NULL] AS earlier
    FROM (
        SELECT *, unnest(oot_period_aucs) AS oot_auc, generate_subscripts(oot_period_aucs, 1) AS oot_period
        FROM model_versions
    )
)
WHERE oot_auc IS NOT NULL
