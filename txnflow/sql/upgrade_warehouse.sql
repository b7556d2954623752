WITH {parsed_bronze}, deliveries AS (
  SELECT transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud_candidate, publish_time, message_id, 0 AS form
  FROM parsed WHERE reason IS NULL
  UNION ALL
  SELECT transaction_id, user_id, amount, merchant, "timestamp", is_fraud_candidate, publish_time, message_id, 1
  FROM bronze_typed
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND merchant IS NOT NULL AND "timestamp" IS NOT NULL AND is_fraud_candidate IS NOT NULL
), missed AS (
  SELECT * FROM deliveries d
  WHERE NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = d.transaction_id)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY publish_time, message_id, form) = 1
), facts AS (
  SELECT transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud_candidate FROM silver_history
  UNION ALL SELECT transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud_candidate FROM missed
), rows_in AS (
  SELECT transaction_id, user_id, amount, merchant,
{enrich}
  FROM facts
), {fraud_metrics}
SELECT * FROM metrics
