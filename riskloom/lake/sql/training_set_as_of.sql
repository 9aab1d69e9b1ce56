-- uses: gold_feature_store, gold_label_store
SELECT
    loan_id, customer_id, f.snapshot_date, l.snapshot_date AS label_date, label, label_def, age_capped, is_pmet,
    annual_income, interest_rate, debt_to_salary, avg_fe_10_last_6m, clickstream_snapshot_count
FROM gold_feature_store f JOIN gold_label_store l USING (loan_id, customer_id)
WHERE f.snapshot_date <= DATE '2024-12-01' AND l.snapshot_date <= DATE '2024-12-01'
