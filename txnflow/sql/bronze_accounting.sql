WITH {parsed_bronze}
SELECT CASE WHEN transaction_id IS NULL THEN 'no_id'
            WHEN EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id) THEN 'known'
            WHEN reason IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS outcome,
       count(*)::BIGINT AS message_count
FROM parsed WHERE publish_time > TIMESTAMPTZ '2026-03-30 23:00:00+00' GROUP BY 1
