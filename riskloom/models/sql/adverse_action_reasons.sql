-- uses: linear_scores, linear_contributions
SELECT
    loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY contribution DESC, feature_name)::INTEGER AS reason_rank,
    feature_name, contribution, was_filled
FROM linear_contributions JOIN linear_scores USING (loan_id, version_id)
WHERE is_newest AND log_odds > 0 AND contribution > 0
QUALIFY reason_rank <= 3
