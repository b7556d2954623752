WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT * FROM metrics
WHERE metric_timestamp + INTERVAL 1 HOUR <= (SELECT max(transaction_timestamp) FROM silver_history) - INTERVAL 1 HOUR
