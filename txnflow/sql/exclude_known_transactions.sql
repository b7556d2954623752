WITH {parsed_bronze}
SELECT message_id, publish_time, transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud_candidate
FROM parsed
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
