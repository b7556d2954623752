SELECT 'bronze' AS layer, count(*)::BIGINT AS row_count FROM bronze_messages
UNION ALL SELECT 'silver', count(*)::BIGINT FROM silver_history
UNION ALL SELECT 'fraud_metrics', count(*)::BIGINT FROM fraud_hours_prior
UNION ALL SELECT 'merchant_analytics', count(*)::BIGINT FROM merchant_hours_prior
