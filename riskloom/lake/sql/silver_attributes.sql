-- uses: typed_attributes
SELECT
    customer_id, name, ssn, upper(trim(occupation, ' ')) AS occupation, age_original, age,
    CASE WHEN age < 0 THEN 18 WHEN age > 150 THEN 65 ELSE age END AS age_capped,
    CASE WHEN dated THEN snapshot_date END AS snapshot_date,
    coalesce(regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+'), false) AS valid_customer_id,
    coalesce(dated, false) AS valid_snapshot_date,
    coalesce(age BETWEEN 18 AND 100, false) AS valid_age,
    coalesce(regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}'), false) AS valid_ssn
FROM (SELECT *, snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' AS dated FROM typed_attributes)
