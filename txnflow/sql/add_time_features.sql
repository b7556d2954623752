SELECT message_id, transaction_id, "timestamp",
       hour("timestamp" AT TIME ZONE 'UTC')::BIGINT AS hour_of_day,
       dayname("timestamp" AT TIME ZONE 'UTC') AS day_of_week
FROM bronze_typed
