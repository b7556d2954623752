WITH bronze_messages AS (SELECT data, message_id, publish_time FROM inbound_messages), {parsed_bronze}, first_sent AS (
  SELECT * FROM parsed
  WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY publish_time, message_id) = 1
), new_rows AS (
  SELECT transaction_id, user_id, amount, merchant,
{enrich}
  FROM first_sent
), added AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(*)::BIGINT AS new_transactions
  FROM new_rows GROUP BY 1
), rows_in AS (
  SELECT * FROM silver_history UNION ALL SELECT * FROM new_rows
), {fraud_metrics}
SELECT m.*, a.new_transactions FROM metrics m JOIN added a USING (metric_timestamp)
