SELECT * FROM bronze_messages WHERE CAST(publish_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-29'
