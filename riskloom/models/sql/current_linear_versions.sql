-- Each model's newest logistic version, and whether it is the newest of them all.
SELECT model_id, version_id, intercept,
    row_number() OVER (ORDER BY training_date DESC, version_id DESC) = 1 AS is_newest
FROM model_versions
WHERE model_type = 'logistic_regression'
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY training_date DESC, version_id DESC) = 1
