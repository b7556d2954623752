WITH {parsed_bronze},
new_silver AS (
  SELECT transaction_id, user_id, amount, merchant,
{enrich}
  FROM parsed
  WHERE reason IS NULL AND publish_time > TIMESTAMPTZ '2026-03-30 23:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
),
rows_in AS (
  SELECT * FROM (
    SELECT transaction_id, user_id, amount, merchant, merchant_category, transaction_timestamp, is_fraud_candidate,
           risk_score FROM silver_history
    UNION ALL
    SELECT transaction_id, user_id, amount, merchant, merchant_category, transaction_timestamp, is_fraud_candidate,
           risk_score FROM new_silver
  ) WHERE transaction_timestamp >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
),
{fraud_metrics},
{merchant_metrics}
SELECT 'silver' AS layer, count(*)::BIGINT AS rows_appended FROM new_silver
UNION ALL
SELECT 'fraud_metrics', count(*)::BIGINT FROM metrics
WHERE metric_timestamp NOT IN (SELECT metric_timestamp FROM fraud_hours_prior)
UNION ALL
SELECT 'merchant_analytics', count(*)::BIGINT FROM merchant_metrics m
WHERE NOT EXISTS (SELECT 1 FROM merchant_hours_prior p
                  WHERE p.merchant = m.merchant AND p.metric_timestamp = m.metric_timestamp)
