-- uses: newest_versions
SELECT
    model_id, row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, feature_name)::INTEGER AS feature_rank,
    version_id, feature_name, weight
FROM newest_versions JOIN model_weights USING (version_id)
QUALIFY feature_rank <= 20
