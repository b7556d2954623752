WITH {parsed_bronze}, marked AS (
  SELECT 'bronze_messages' AS table_name, publish_time AS stored_at,
         CASE WHEN j_type = 'OBJECT' AND coalesce(t_user, 'NULL') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN v_user = 'cust_0000000001'
              ELSE regexp_matches(data, '(^|[^A-Za-z0-9_])cust_0000000001($|[^A-Za-z0-9_])') END AS gone
  FROM parsed
  UNION ALL SELECT 'bronze_typed', publish_time, user_id = 'cust_0000000001' FROM bronze_typed
  UNION ALL SELECT 'silver_history', transaction_timestamp, user_id = 'cust_0000000001' FROM silver_history
)
SELECT table_name, (stored_at AT TIME ZONE 'UTC')::DATE AS day, count_if(gone)::BIGINT AS rows_removed,
       count_if(NOT coalesce(gone, false))::BIGINT AS rows_kept
FROM marked GROUP BY ALL HAVING count_if(gone) > 0
