WITH {parsed_bronze}
SELECT data, subscription_name, message_id, publish_time, attributes, transaction_id
FROM parsed WHERE transaction_id IS NOT NULL
