SELECT h.merchant, h.metric_timestamp, h.transaction_count, h.fraud_count,
       h.fraud_count / h.transaction_count AS fraud_rate, b.flagged / b.total AS baseline_rate
FROM merchant_hours_prior h, LATERAL (
  SELECT sum(fraud_count)::BIGINT AS flagged, sum(transaction_count)::BIGINT AS total FROM merchant_hours_prior p
  WHERE p.merchant = h.merchant AND p.metric_timestamp < h.metric_timestamp
    AND p.metric_timestamp >= h.metric_timestamp - INTERVAL 168 HOURS
) b
WHERE h.fraud_count >= 3 AND h.transaction_count > 0 AND b.total > 0
  AND h.fraud_count * b.total >= 3 * b.flagged * h.transaction_count
