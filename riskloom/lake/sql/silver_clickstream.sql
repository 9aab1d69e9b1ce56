-- uses: typed_clicks
SELECT
    customer_id, CASE WHEN dated THEN snapshot_date END AS snapshot_date,
    greatest(coalesce(COLUMNS('^fe_'), 0), 0),
    coalesce(regexp_full_match(customer_id, 'CUS_0x[0-9A-Fa-f]+'), false) AS valid_customer_id,
    coalesce(dated, false) AS valid_snapshot_date,
    (20 - len([measure FOR measure IN measures IF measure >= 0]))::INTEGER AS defaulted_count
FROM (
    SELECT *, snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' AS dated, [*COLUMNS('^fe_')] AS measures
    FROM typed_clicks
)
