-- uses: flagged_customers
WITH every_row AS (
    SELECT feed, customer_id, age_flag IS NOT NULL AS removed
    FROM (
        SELECT 'loan_daily' AS feed, customer_id FROM loan_daily
        UNION ALL SELECT 'customer_attributes', customer_id FROM customer_attributes
        UNION ALL SELECT 'customer_financials', customer_id FROM customer_financials
        UNION ALL SELECT 'clickstream', customer_id FROM clickstream
    ) LEFT JOIN flagged_customers USING (customer_id)
)
SELECT *, coalesce(100.0::DOUBLE * flagged_customers / nullif(total_customers, 0), 0) AS flagged_pct
FROM (
    SELECT
        feed, count(removed) AS rows_before, count(*) FILTER (removed) AS rows_removed,
        count(*) FILTER (NOT removed) AS rows_after,
        (SELECT count(DISTINCT customer_id) FROM every_row) AS total_customers,
        (SELECT count(*) FROM flagged_customers) AS flagged_customers
    FROM unnest(['loan_daily', 'customer_attributes', 'customer_financials', 'clickstream']) AS feeds(feed)
    LEFT JOIN every_row USING (feed)
    GROUP BY feed
)
