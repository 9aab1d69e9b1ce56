-- uses: silver_loans
SELECT loan_id, customer_id, snapshot_date, bool_or(dpd >= 30)::INTEGER AS label, '30dpd_6mob' AS label_def
FROM silver_loans
WHERE mob = 6 AND loan_id IS NOT NULL
GROUP BY loan_id, customer_id, snapshot_date
