-- The distinct valid ledger rows at month 0.
-- uses: silver_loans
SELECT DISTINCT loan_id, customer_id, snapshot_date FROM silver_loans WHERE mob = 0 AND loan_id IS NOT NULL
