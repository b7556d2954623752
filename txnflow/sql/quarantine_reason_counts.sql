WITH {parsed_bronze}
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date, reason, count(*)::BIGINT AS message_count
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
