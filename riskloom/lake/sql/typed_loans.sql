-- The ledger with numbers and dates read.
-- uses: readable_dates
SELECT
    loan_id, customer_id,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['tenure', 'installment_num']),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)) AS INTEGER),
    TRY_CAST(regexp_extract(regexp_replace(
        COLUMNS(['loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance']),
        '[_,$[:space:]]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE),
    (SELECT day FROM readable_dates WHERE text = feed.loan_start_date) AS loan_start_date,
    (SELECT day FROM readable_dates WHERE text = feed.snapshot_date) AS snapshot_date
FROM loan_daily AS feed
