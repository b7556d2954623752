WITH {parsed_bronze}
SELECT transaction_id, user_id, amount, merchant, transaction_timestamp AS "timestamp", is_fraud_candidate,
       subscription_name, message_id, publish_time
FROM parsed WHERE reason IS NULL
