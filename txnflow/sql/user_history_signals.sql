WITH s AS (
  SELECT transaction_id, user_id, transaction_timestamp, merchant, amount::DECIMAL(28,10) AS amount FROM silver_history
)
SELECT transaction_id, user_id, transaction_timestamp,
       count(*) OVER day AS transactions_24h, coalesce(sum(amount) OVER day, 0)::DOUBLE AS volume_24h,
       (epoch_us(transaction_timestamp) - epoch_us(max(transaction_timestamp) OVER earlier)) / 1000000 AS seconds_since_previous,
       (sum(amount) OVER earlier)::DOUBLE / nullif(count(*) OVER earlier, 0) AS average_before,
       transaction_timestamp = min(transaction_timestamp) OVER (PARTITION BY user_id, merchant) AS is_new_merchant
FROM s
WINDOW day AS (PARTITION BY user_id ORDER BY transaction_timestamp
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY user_id ORDER BY transaction_timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
