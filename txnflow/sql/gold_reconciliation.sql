WITH h AS (SELECT metric_timestamp, sum(total_transactions)::BIGINT AS hourly_total
           FROM fraud_hours_prior GROUP BY 1),
     m AS (SELECT metric_timestamp, sum(transaction_count)::BIGINT AS merchant_total
           FROM merchant_hours_prior GROUP BY 1)
SELECT coalesce(h.metric_timestamp, m.metric_timestamp) AS metric_timestamp, h.hourly_total, m.merchant_total
FROM h FULL OUTER JOIN m ON h.metric_timestamp = m.metric_timestamp
WHERE h.hourly_total IS DISTINCT FROM m.merchant_total
