SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(DISTINCT user_id)::BIGINT AS high_risk_users_count
FROM silver_history WHERE risk_score >= 0.7 GROUP BY 1
