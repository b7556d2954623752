WITH {parsed_bronze}
SELECT data, subscription_name, message_id, publish_time, attributes, reason
FROM parsed WHERE reason IS NOT NULL
