WITH {parsed_bronze}, recovered AS (
  SELECT transaction_id, user_id, amount, merchant,
{enrich}
  FROM parsed
  WHERE reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
), hours AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(*)::BIGINT AS recovered_transactions
  FROM recovered GROUP BY 1
), rows_in AS (
  SELECT * FROM silver_history UNION ALL SELECT * FROM recovered
), {fraud_metrics}
SELECT m.*, h.recovered_transactions, m.metric_timestamp IN (SELECT metric_timestamp FROM fraud_hours_prior) AS was_stored
FROM metrics m JOIN hours h USING (metric_timestamp)
