WITH {parsed_bronze},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY publish_time, message_id) AS rn
  FROM parsed
  WHERE reason IS NULL AND publish_time > TIMESTAMPTZ '2026-03-30 23:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
)
SELECT transaction_id, user_id, amount, merchant,
{enrich}
FROM firsts WHERE rn = 1
