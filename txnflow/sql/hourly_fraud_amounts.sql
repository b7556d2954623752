SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp,
       coalesce((CASE WHEN max(CASE WHEN (CASE WHEN is_fraud_candidate THEN amount END) IS NULL THEN 0.0 WHEN isnan((CASE WHEN is_fraud_candidate THEN amount END)) OR abs((CASE WHEN is_fraud_candidate THEN amount END)) >= 1e11 THEN 'inf'::DOUBLE ELSE abs((CASE WHEN is_fraud_candidate THEN amount END) * 10000 - round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan((CASE WHEN is_fraud_candidate THEN amount END)) AND abs((CASE WHEN is_fraud_candidate THEN amount END)) < 1e11 THEN round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum((CASE WHEN is_fraud_candidate THEN amount END)) END), 0.0) AS fraud_volume,
       (CASE WHEN max(CASE WHEN (CASE WHEN is_fraud_candidate THEN amount END) IS NULL THEN 0.0 WHEN isnan((CASE WHEN is_fraud_candidate THEN amount END)) OR abs((CASE WHEN is_fraud_candidate THEN amount END)) >= 1e11 THEN 'inf'::DOUBLE ELSE abs((CASE WHEN is_fraud_candidate THEN amount END) * 10000 - round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan((CASE WHEN is_fraud_candidate THEN amount END)) AND abs((CASE WHEN is_fraud_candidate THEN amount END)) < 1e11 THEN round((CASE WHEN is_fraud_candidate THEN amount END) * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum((CASE WHEN is_fraud_candidate THEN amount END)) END) / nullif(count((CASE WHEN is_fraud_candidate THEN amount END)), 0) AS avg_fraud_amount
FROM silver_history GROUP BY 1
