-- What each weight of each current linear version adds to each loan's log odds.
-- uses: feature_values, current_linear_versions
SELECT loan_id, version_id, feature_name, value IS NULL AS was_filled,
    weight * (coalesce(value, fill_value) - mean_value) / std_value AS contribution
FROM (
    SELECT loan_id, w.* FROM labelled_loans, (FROM model_weights SEMI JOIN current_linear_versions USING (version_id)) w
) LEFT JOIN feature_values USING (loan_id, feature_name)
