WITH {parsed_bronze},
-- A reason that is checked before event times stands; the other two are looked at again.
again AS (
  SELECT *, CASE WHEN regexp_full_match(v_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN TRY_CAST(v_ts || CASE WHEN regexp_matches(v_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM parsed WHERE reason IS NOT NULL
),
judged AS (
  SELECT *, CASE WHEN reason <> 'bad_timestamp' THEN reason
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN lower(v_flag) NOT IN ('true', 'false') THEN 'bad_flag' END AS new_reason
  FROM again
)
SELECT message_id, publish_time, reason AS old_reason, new_reason,
       CASE WHEN new_reason IS NOT NULL THEN 'rejected'
            WHEN v_id IN (SELECT transaction_id FROM silver_history) THEN 'known' ELSE 'loads' END AS outcome,
       CASE WHEN new_reason IS NULL THEN v_id END AS transaction_id,
       CASE WHEN new_reason IS NULL THEN ts END AS transaction_timestamp
FROM judged
