merchant_metrics AS (
  SELECT merchant, merchant_category, (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp,
         count(*)::BIGINT AS transaction_count, count_if(is_fraud_candidate)::BIGINT AS fraud_count,
         (count_if(is_fraud_candidate)::DOUBLE / count(*)::DOUBLE) AS fraud_rate,
         (CASE WHEN max(CASE WHEN amount IS NULL THEN 0.0 WHEN isnan(amount) OR abs(amount) >= 1e11 THEN 'inf'::DOUBLE ELSE abs(amount * 10000 - round(amount * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan(amount) AND abs(amount) < 1e11 THEN round(amount * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum(amount) END) AS total_volume,
         (CASE WHEN max(CASE WHEN amount IS NULL THEN 0.0 WHEN isnan(amount) OR abs(amount) >= 1e11 THEN 'inf'::DOUBLE ELSE abs(amount * 10000 - round(amount * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan(amount) AND abs(amount) < 1e11 THEN round(amount * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum(amount) END) / count(amount) AS avg_transaction_amount
  FROM rows_in GROUP BY 1, 2, 3
)
