WITH {parsed_bronze}
SELECT transaction_id, min(publish_time) AS first_publish_time, count(*)::BIGINT AS deliveries
FROM parsed
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
GROUP BY transaction_id
