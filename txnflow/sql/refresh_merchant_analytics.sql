WITH rows_in AS (
  SELECT * FROM silver_history WHERE transaction_timestamp >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
), {merchant_metrics}
SELECT * FROM merchant_metrics
UNION ALL
SELECT merchant, merchant_category, metric_timestamp, transaction_count, fraud_count, fraud_rate, total_volume,
       avg_transaction_amount
FROM merchant_hours_prior p
WHERE NOT EXISTS (SELECT 1 FROM merchant_metrics m WHERE m.merchant = p.merchant AND m.metric_timestamp = p.metric_timestamp)
