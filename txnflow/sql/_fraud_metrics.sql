hourly AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(*)::BIGINT AS total_transactions,
         count_if(is_fraud_candidate)::BIGINT AS fraud_transactions,
         (CASE WHEN max(CASE WHEN amount IS NULL THEN 0.0 WHEN isnan(amount) OR abs(amount) >= 1e11 THEN 'inf'::DOUBLE ELSE abs(amount * 10000 - round(amount * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan(amount) AND abs(amount) < 1e11 THEN round(amount * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum(amount) END) AS total_volume,
         coalesce((CASE WHEN max(CASE WHEN (CASE WHEN is_fraud_candidate THEN amount END) IS NULL THEN 0.0 WHEN isnan((CASE WHEN is_fraud_candidate THEN amount END)) OR abs((CASE WHEN is_fraud_candidate THEN amount END)) >= 1e11 THEN 'inf'::DOUBLE ELSE abs((CASE WHEN is_fraud_candidate THEN amount END) * 10000 - round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan((CASE WHEN is_fraud_candidate THEN amount END)) AND abs((CASE WHEN is_fraud_candidate THEN amount END)) < 1e11 THEN round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum((CASE WHEN is_fraud_candidate THEN amount END)) END), 0.0) AS fraud_volume,
         (CASE WHEN max(CASE WHEN amount IS NULL THEN 0.0 WHEN isnan(amount) OR abs(amount) >= 1e11 THEN 'inf'::DOUBLE ELSE abs(amount * 10000 - round(amount * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan(amount) AND abs(amount) < 1e11 THEN round(amount * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum(amount) END) / count(amount) AS avg_transaction_amount,
         (CASE WHEN max(CASE WHEN (CASE WHEN is_fraud_candidate THEN amount END) IS NULL THEN 0.0 WHEN isnan((CASE WHEN is_fraud_candidate THEN amount END)) OR abs((CASE WHEN is_fraud_candidate THEN amount END)) >= 1e11 THEN 'inf'::DOUBLE ELSE abs((CASE WHEN is_fraud_candidate THEN amount END) * 10000 - round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan((CASE WHEN is_fraud_candidate THEN amount END)) AND abs((CASE WHEN is_fraud_candidate THEN amount END)) < 1e11 THEN round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum((CASE WHEN is_fraud_candidate THEN amount END)) END) / nullif(count((CASE WHEN is_fraud_candidate THEN amount END)), 0) AS avg_fraud_amount
  FROM rows_in GROUP BY 1
), merchant_counts AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, merchant, count(*) AS n FROM rows_in GROUP BY 1, 2
), top AS (
  SELECT metric_timestamp, merchant AS top_merchant FROM (
    SELECT *, row_number() OVER (PARTITION BY metric_timestamp ORDER BY n DESC, merchant) AS rn FROM merchant_counts
  ) WHERE rn = 1
), risky AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, count(DISTINCT user_id)::BIGINT AS high_risk_users_count
  FROM rows_in WHERE risk_score >= 0.7 GROUP BY 1
), metrics AS (
  SELECT h.metric_timestamp, h.total_transactions, h.fraud_transactions,
         (h.fraud_transactions::DOUBLE / h.total_transactions::DOUBLE) AS fraud_rate,
         h.total_volume, h.fraud_volume, h.avg_transaction_amount, h.avg_fraud_amount, t.top_merchant,
         coalesce(r.high_risk_users_count, 0)::BIGINT AS high_risk_users_count
  FROM hourly h LEFT JOIN top t USING (metric_timestamp) LEFT JOIN risky r USING (metric_timestamp)
)
