SELECT message_id, transaction_id, TIMESTAMPTZ '2026-03-31 00:00:00+00' AS ingestion_timestamp FROM bronze_typed
