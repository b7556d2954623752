SELECT transaction_id,
       CASE WHEN transaction_id IS NULL THEN 'transaction_id' WHEN user_id IS NULL THEN 'user_id'
            WHEN amount IS NULL THEN 'amount' WHEN merchant IS NULL THEN 'merchant'
            WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp'
            WHEN is_fraud_candidate IS NULL THEN 'is_fraud_candidate' END AS "column"
FROM silver_history
WHERE transaction_id IS NULL OR user_id IS NULL OR amount IS NULL OR merchant IS NULL
   OR transaction_timestamp IS NULL OR is_fraud_candidate IS NULL
