SELECT (date_trunc('minute', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS window_start,
       count(*)::BIGINT AS message_count, count(*)::DOUBLE / 60.0 AS messages_per_second
FROM bronze_messages GROUP BY 1
