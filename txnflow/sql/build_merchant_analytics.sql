WITH rows_in AS (
  SELECT * FROM silver_history WHERE transaction_timestamp >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
), {merchant_metrics}
SELECT m.* FROM merchant_metrics m
WHERE NOT EXISTS (SELECT 1 FROM merchant_hours_prior p
                  WHERE p.merchant = m.merchant AND p.metric_timestamp = m.metric_timestamp)
