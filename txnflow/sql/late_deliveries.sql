WITH {parsed_bronze},
delays AS (
  SELECT publish_time, (epoch_us(publish_time) - epoch_us(transaction_timestamp)) / 1000000.0 AS delay
  FROM parsed WHERE reason IS NULL
)
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date,
       CASE WHEN delay < 0 THEN 'future' WHEN delay < 60 THEN 'under_1_minute' WHEN delay < 3600 THEN 'under_1_hour'
            WHEN delay < 86400 THEN 'under_1_day' ELSE 'over_1_day' END AS lateness,
       count(*)::BIGINT AS message_count, max(delay)::DOUBLE AS max_delay_seconds
FROM delays GROUP BY 1, 2
