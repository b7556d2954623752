WITH {parsed_bronze}
SELECT transaction_id, user_id, amount, merchant,
{enrich}
FROM parsed
WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.transaction_id = parsed.transaction_id)
