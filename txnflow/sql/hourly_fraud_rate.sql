SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(*)::BIGINT AS total_transactions,
       count_if(is_fraud_candidate)::BIGINT AS fraud_transactions,
       (count_if(is_fraud_candidate)::DOUBLE / count(*)::DOUBLE) AS fraud_rate
FROM silver_history GROUP BY 1
