SELECT data, 'projects/ledgerline-sbx/subscriptions/txn-landing-v2' AS subscription_name, message_id, publish_time,
       CASE WHEN attributes IS NULL THEN NULL
            WHEN attributes.transaction_id IS NULL AND attributes.origin IS NULL THEN '{}'
            WHEN attributes.origin IS NULL THEN json_object('transaction_id', attributes.transaction_id)::VARCHAR
            WHEN attributes.transaction_id IS NULL THEN json_object('origin', attributes.origin)::VARCHAR
            ELSE json_object('transaction_id', attributes.transaction_id, 'origin', attributes.origin)::VARCHAR
       END AS attributes
FROM inbound_messages
