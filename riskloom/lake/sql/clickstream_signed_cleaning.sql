-- uses: readable_dates
SELECT
    customer_id, day AS snapshot_date,
    TRY_CAST(regexp_extract(regexp_replace(COLUMNS('^fe_'), '[^0-9-]', '', 'g'), '^-?[0-9]+$') AS INTEGER)
FROM clickstream LEFT JOIN readable_dates ON text = snapshot_date
