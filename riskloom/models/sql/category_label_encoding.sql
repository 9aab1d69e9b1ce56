WITH cells AS (
    SELECT loan_id, prediction_date, feature, value
    FROM labelled_loans UNPIVOT INCLUDE NULLS (value FOR feature IN (credit_mix, occupation))
), codes AS (
    SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS code
    FROM (
        SELECT feature, value FROM cells WHERE prediction_date < DATE '2024-01-01' AND value IS NOT NULL
        UNION SELECT feature, 'Unknown' FROM cells
    )
)
SELECT
    loan_id,
    max(coalesce(known.code, fallback.code)) FILTER (feature = 'credit_mix') AS credit_mix_code,
    max(coalesce(known.code, fallback.code)) FILTER (feature = 'occupation') AS occupation_code
FROM cells
LEFT JOIN codes known USING (feature, value)
JOIN (SELECT feature, code FROM codes WHERE value = 'Unknown') fallback USING (feature)
GROUP BY loan_id
