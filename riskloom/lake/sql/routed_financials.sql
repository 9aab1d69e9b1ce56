-- The typed financials with the first rule that each row breaks.
-- uses: typed_financials
SELECT *, CASE
    WHEN regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+') IS NOT true THEN 'bad_customer_id'
    WHEN (snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') IS NOT true THEN 'bad_snapshot_date'
    WHEN annual_income NOT BETWEEN 1000 AND 10000000 THEN 'quarantine_income'
    WHEN monthly_inhand_salary NOT BETWEEN 100 AND 1000000 THEN 'quarantine_salary'
    ELSE 'kept'
END AS outcome
FROM typed_financials
