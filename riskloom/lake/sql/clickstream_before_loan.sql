-- The deviation is taken around each customer's median, so that huge values lose no digits.
-- uses: valid_loans, typed_clicks
SELECT
    loan_id, l.customer_id, loan_start_date, count(snapshot_date) AS history_rows,
    avg(fe_10) AS fe_10_mean, stddev_samp(centred) AS fe_10_std
FROM valid_loans l
LEFT JOIN (
    SELECT *, fe_10 - median(fe_10) OVER (PARTITION BY customer_id) AS centred
    FROM typed_clicks WHERE snapshot_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
) c ON c.customer_id = l.customer_id AND snapshot_date < loan_start_date
GROUP BY ALL
