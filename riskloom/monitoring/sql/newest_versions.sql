-- The newest version of each model.
FROM model_versions QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY training_date DESC, version_id DESC) = 1
