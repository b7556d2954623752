SELECT * EXCLUDE (ingestion_timestamp, stored_at), stored_at AS ingestion_timestamp
FROM (
  SELECT transaction_id, user_id, amount, merchant,
{enrich},
    s.ingestion_timestamp AS stored_at
  FROM silver_history s
)
