-- The typed financials with the credit history phrase read both ways.
-- uses: typed_financials
SELECT
    *,
    CASE WHEN credit_history_age IS NOT NULL THEN
        12::BIGINT * coalesce(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Year', 1) AS INTEGER), 0)
        + coalesce(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Month', 1) AS INTEGER), 0)
    END AS history_months,
    12::BIGINT * coalesce(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Years', 1) AS INTEGER), 0)
        + coalesce(TRY_CAST(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Months', 1) AS INTEGER), 0)
        AS months_plural_only
FROM typed_financials
