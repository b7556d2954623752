WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT * FROM metrics
