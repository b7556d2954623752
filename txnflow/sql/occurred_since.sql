SELECT * FROM silver_history WHERE transaction_timestamp >= TIMESTAMPTZ '2026-03-29 12:00:00+00'
