SELECT transaction_id, user_id, amount, merchant,
       CASE WHEN merchant IN ('Amazon', 'Apple', 'Steam') THEN 'E-commerce'
            WHEN merchant = 'Local_Cafe' THEN 'Food & Beverage' ELSE 'Other' END AS merchant_category,
       "timestamp" AS transaction_timestamp, is_fraud_candidate,
       CASE WHEN is_fraud_candidate AND amount > 1000 THEN 0.9 WHEN is_fraud_candidate THEN 0.7
            WHEN amount > 500 THEN 0.3 ELSE 0.1 END::DOUBLE AS risk_score,
       CASE WHEN amount < 50 THEN 'Small (<$50)' WHEN amount < 200 THEN 'Medium ($50-$200)'
            WHEN amount < 1000 THEN 'Large ($200-$1000)' ELSE 'Very Large (>$1000)' END AS amount_bucket,
       hour("timestamp" AT TIME ZONE 'UTC')::BIGINT AS hour_of_day,
       dayname("timestamp" AT TIME ZONE 'UTC') AS day_of_week,
       TIMESTAMPTZ '2026-03-31 00:00:00+00' AS ingestion_timestamp
FROM bronze_typed b
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND merchant IS NOT NULL AND "timestamp" IS NOT NULL
  AND is_fraud_candidate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = b.transaction_id)
