WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT metric_timestamp, total_transactions, high_risk_users_count FROM metrics
