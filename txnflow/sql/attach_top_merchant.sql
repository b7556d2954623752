WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT metric_timestamp, total_transactions, total_volume, avg_transaction_amount, top_merchant FROM metrics
