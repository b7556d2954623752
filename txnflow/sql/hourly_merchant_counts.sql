SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, merchant, count(*)::BIGINT AS transaction_count
FROM silver_history GROUP BY 1, 2
