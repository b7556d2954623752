SELECT metric_timestamp, fraud_rate FROM fraud_hours_prior ORDER BY metric_timestamp
