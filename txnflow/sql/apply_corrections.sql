WITH {parsed_bronze}, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud_candidate
                               ORDER BY publish_time, message_id DESC) AS delivery
  FROM parsed WHERE reason IS NULL
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY publish_time DESC, message_id DESC) AS version
  FROM ordered WHERE delivery = 1
), current_version AS (SELECT * FROM versions WHERE version = 1), stored AS (
  SELECT s.transaction_id, count(*)::BIGINT AS replaced_rows
  FROM silver_history s JOIN current_version c USING (transaction_id)
  GROUP BY 1
  HAVING bool_or((s.user_id, s.amount, s.merchant, s.transaction_timestamp, s.is_fraud_candidate)
                 IS DISTINCT FROM (c.user_id, c.amount, c.merchant, c.transaction_timestamp, c.is_fraud_candidate))
)
SELECT transaction_id, user_id, amount, merchant,
{enrich},
    replaced_rows
FROM current_version JOIN stored USING (transaction_id)
