SELECT * FROM silver_history ORDER BY transaction_timestamp, transaction_id LIMIT 5
