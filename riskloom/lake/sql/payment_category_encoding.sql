-- uses: typed_financials
SELECT
    customer_id, snapshot_date,
    CASE WHEN contains(behaviour, 'HIGH_SPENT') THEN 1 ELSE 0 END AS spending_level,
    CASE WHEN contains(behaviour, 'LARGE_VALUE') THEN 2 WHEN contains(behaviour, 'MEDIUM_VALUE') THEN 1 ELSE 0 END
        AS value_size,
    CASE minimum WHEN 'YES' THEN 1 ELSE 0 END AS payment_min_yes,
    CASE minimum WHEN 'NM' THEN 1 ELSE 0 END AS payment_min_nm,
    CASE mix WHEN 'GOOD' THEN 1 ELSE 0 END AS credit_mix_good,
    CASE mix WHEN 'STANDARD' THEN 1 ELSE 0 END AS credit_mix_standard,
    CASE mix WHEN 'BAD' THEN 1 ELSE 0 END AS credit_mix_bad
FROM (
    SELECT *, upper(payment_behaviour) AS behaviour, upper(trim(payment_of_min_amount, ' ')) AS minimum,
        upper(trim(credit_mix, ' ')) AS mix
    FROM typed_financials
)
