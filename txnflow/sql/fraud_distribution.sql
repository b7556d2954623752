WITH s AS (SELECT sum(fraud_transactions)::BIGINT AS flagged, sum(total_transactions)::BIGINT AS total
           FROM fraud_hours_prior)
SELECT 'flagged' AS label, flagged AS transaction_count, flagged::DOUBLE / total::DOUBLE AS share FROM s
UNION ALL
SELECT 'legitimate', (total - flagged)::BIGINT, (total - flagged)::DOUBLE / total::DOUBLE FROM s
