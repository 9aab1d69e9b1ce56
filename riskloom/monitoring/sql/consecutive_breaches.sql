-- uses: monthly_performance
WITH breaches AS (
    SELECT model_id, inference_month, coalesce(round(roc_auc, 9) < 0.7, false) AS auc_breach,
        round(abs(predicted_default_rate - actual_default_rate), 9) > 0.05 AS rate_breach
    FROM monthly_performance
)
SELECT
    b.*,
    b.auc_breach AND coalesce(previous.auc_breach, false) AS auc_trigger,
    b.rate_breach AND coalesce(previous.rate_breach, false) AS rate_trigger,
    auc_trigger OR rate_trigger AS refresh_due
FROM breaches b
LEFT JOIN breaches previous
    ON previous.model_id = b.model_id AND previous.inference_month + INTERVAL 1 MONTH = b.inference_month
