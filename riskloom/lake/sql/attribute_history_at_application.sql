-- uses: loan_applications, typed_attributes
SELECT l.*, a.snapshot_date AS attributes_date, age, occupation
FROM loan_applications l
LEFT JOIN (FROM typed_attributes WHERE snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31') a
    ON a.customer_id = l.customer_id AND a.snapshot_date <= l.snapshot_date
