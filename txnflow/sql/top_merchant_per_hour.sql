WITH counts AS (
  SELECT (date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS metric_timestamp, merchant, count(*) AS n FROM silver_history GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric_timestamp ORDER BY n DESC, merchant) AS rn FROM counts
)
SELECT metric_timestamp, merchant AS top_merchant FROM ranked WHERE rn = 1
