SELECT * FROM bronze_messages WHERE publish_time > TIMESTAMPTZ '2026-03-30 11:00:00+00'
