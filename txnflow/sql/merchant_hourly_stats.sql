WITH rows_in AS (SELECT * FROM silver_history), {merchant_metrics}
SELECT * FROM merchant_metrics
