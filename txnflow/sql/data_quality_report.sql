WITH now AS (
  SELECT s.* RENAME (merchant_category AS old_category, risk_score AS old_risk, amount_bucket AS old_bucket,
                     hour_of_day AS old_hour, day_of_week AS old_day, ingestion_timestamp AS stored_at),
{enrich},
    count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM silver_history s
)
SELECT 'silver_history' AS table_name, 'unique_id' AS check_name, count(*)::BIGINT AS rows_checked,
       count_if(copies > 1)::BIGINT AS rows_failed FROM now
UNION ALL
SELECT 'silver_history', 'merchant_category', count(*), count_if(old_category IS DISTINCT FROM merchant_category) FROM now
UNION ALL
SELECT 'silver_history', 'risk_score', count(*), count_if(old_risk IS DISTINCT FROM risk_score) FROM now
UNION ALL
SELECT 'silver_history', 'amount_bucket', count(*), count_if(old_bucket IS DISTINCT FROM amount_bucket) FROM now
UNION ALL
SELECT 'silver_history', 'hour_of_day', count(*), count_if(old_hour IS DISTINCT FROM hour_of_day) FROM now
UNION ALL
SELECT 'silver_history', 'day_of_week', count(*), count_if(old_day IS DISTINCT FROM day_of_week) FROM now
UNION ALL
SELECT 'fraud_hours_prior', 'fraud_rate', count(*),
       count_if(total_transactions = 0 OR abs(fraud_rate - fraud_transactions / total_transactions) > 1e-9)
FROM fraud_hours_prior
UNION ALL
SELECT 'merchant_hours_prior', 'fraud_rate', count(*),
       count_if(transaction_count = 0 OR abs(fraud_rate - fraud_count / transaction_count) > 1e-9)
FROM merchant_hours_prior
