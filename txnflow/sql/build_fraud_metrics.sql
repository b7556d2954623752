WITH rows_in AS (
  SELECT * FROM silver_history WHERE transaction_timestamp >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
), {fraud_metrics}
SELECT * FROM metrics WHERE metric_timestamp NOT IN (SELECT metric_timestamp FROM fraud_hours_prior)
