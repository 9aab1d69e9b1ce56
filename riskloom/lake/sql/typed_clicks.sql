-- The behaviour feed with numbers and dates read.
-- uses: readable_dates
SELECT
    customer_id,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS('^fe_'),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)) AS INTEGER),
    (SELECT day FROM readable_dates WHERE text = feed.snapshot_date) AS snapshot_date
FROM clickstream AS feed
