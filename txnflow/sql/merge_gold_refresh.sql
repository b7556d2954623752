WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT * FROM metrics
UNION ALL
SELECT * FROM fraud_hours_prior WHERE metric_timestamp NOT IN (SELECT metric_timestamp FROM metrics)
