SELECT * FROM fraud_hours_prior ORDER BY metric_timestamp DESC LIMIT 24
