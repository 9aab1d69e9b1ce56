-- uses: financials_with_history
SELECT
    customer_id, snapshot_date, credit_history_age, history_months, months_plural_only,
    coalesce(history_months BETWEEN 0 AND 600, false) AS valid_history
FROM financials_with_history
