-- The attributes with numbers and dates read.
-- uses: readable_dates
SELECT
    customer_id, name, ssn, occupation, age AS age_original,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['age']),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)) AS INTEGER),
    (SELECT day FROM readable_dates WHERE text = feed.snapshot_date) AS snapshot_date
FROM customer_attributes AS feed
