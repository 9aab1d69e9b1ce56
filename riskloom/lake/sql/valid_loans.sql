-- The distinct loans whose id, customer and start are valid.
-- uses: typed_loans
SELECT DISTINCT loan_id, customer_id, loan_start_date
FROM typed_loans
WHERE loan_id IS NOT NULL AND regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+')
    AND loan_start_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
