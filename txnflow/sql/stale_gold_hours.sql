WITH rows_in AS (SELECT * FROM silver_history), {fraud_metrics}
SELECT p.metric_timestamp, p.total_transactions AS stored_total,
       coalesce(m.total_transactions, 0)::BIGINT AS current_total,
       p.fraud_transactions AS stored_fraud, coalesce(m.fraud_transactions, 0)::BIGINT AS current_fraud
FROM fraud_hours_prior p LEFT JOIN metrics m USING (metric_timestamp)
WHERE p.total_transactions IS DISTINCT FROM coalesce(m.total_transactions, 0)
   OR p.fraud_transactions IS DISTINCT FROM coalesce(m.fraud_transactions, 0)
