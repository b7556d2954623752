SELECT user_id, (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp,
       count(*)::BIGINT AS transaction_count, sum(amount::DECIMAL(38, 4))::DOUBLE AS total_volume
FROM silver_history GROUP BY 1, 2 HAVING count(*) > 2
