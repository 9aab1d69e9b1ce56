-- uses: gold_feature_store, gold_label_store
WITH features AS (
    SELECT
        date_trunc('month', snapshot_date)::DATE AS snapshot_month,
        count(DISTINCT snapshot_date) AS feature_snapshots, count(*) AS feature_rows,
        count(*) FILTER (matched) AS trainable_rows,
        count(*) FILTER (NOT matched AND snapshot_date >= DATE '2024-07-01') AS pending_rows,
        count(*) FILTER (NOT matched AND snapshot_date < DATE '2024-07-01') AS missing_label_rows
    FROM (
        SELECT *, EXISTS (FROM gold_label_store l WHERE l.loan_id = f.loan_id AND l.customer_id = f.customer_id) AS matched
        FROM gold_feature_store f
    )
    GROUP BY 1
), outcomes AS (
    SELECT
        date_trunc('month', snapshot_date)::DATE AS snapshot_month,
        count(DISTINCT snapshot_date) AS label_snapshots, count(*) AS label_rows,
        count(*) FILTER (label = 1) AS default_rows, count(*) FILTER (NOT matched) AS orphan_labels
    FROM (
        SELECT *, EXISTS (FROM gold_feature_store f WHERE l.loan_id = f.loan_id AND l.customer_id = f.customer_id) AS matched
        FROM gold_label_store l
    )
    GROUP BY 1
), stored AS (
    FROM features FULL JOIN outcomes USING (snapshot_month)
)
SELECT snapshot_month, coalesce(COLUMNS('.*_(snapshots|rows|labels)'), 0) AS "\0"
FROM (
    SELECT unnest(generate_series(min(snapshot_month), max(snapshot_month), INTERVAL 1 MONTH))::DATE AS snapshot_month
    FROM stored
) LEFT JOIN stored USING (snapshot_month)
