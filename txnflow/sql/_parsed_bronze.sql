-- Every bronze row with its payload fields as text, the first rejection reason
-- (null when the payload is a valid transaction) and the typed fields.
-- Bare NaN and Infinity tokens are read as text, so they fail the amount rule.
src AS (
  SELECT b.*, TRY_CAST(regexp_replace(data, ':\s*(-?(NaN|Infinity))(\s*[,}])', ': "\1"\3', 'g') AS JSON) AS j
  FROM bronze_messages b
),
fields AS (
  SELECT *,
    json_type(j) AS j_type,
    json_type(j, '$.transaction_id') AS t_id, json_extract_string(j, '$.transaction_id') AS v_id,
    json_type(j, '$.user_id') AS t_user, json_extract_string(j, '$.user_id') AS v_user,
    json_type(j, '$.amount') AS t_amount, json_extract_string(j, '$.amount') AS v_amount,
    json_type(j, '$.merchant') AS t_merchant, json_extract_string(j, '$.merchant') AS v_merchant,
    json_type(j, '$.timestamp') AS t_ts, json_extract_string(j, '$.timestamp') AS v_ts,
    json_type(j, '$.is_fraud_candidate') AS t_flag, json_extract_string(j, '$.is_fraud_candidate') AS v_flag
  FROM src
),
parsed AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR j_type <> 'OBJECT' THEN 'malformed_json'
      WHEN coalesce(t_id, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY') THEN 'missing_id'
      WHEN coalesce(t_user, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY')
        OR coalesce(t_amount, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY')
        OR coalesce(t_merchant, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY')
        OR coalesce(t_ts, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY')
        OR coalesce(t_flag, 'NULL') IN ('NULL', 'OBJECT', 'ARRAY') THEN 'missing_field'
      WHEN NOT regexp_full_match(v_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR NOT isfinite(TRY_CAST(v_amount AS DOUBLE)) THEN 'bad_amount'
      WHEN NOT regexp_full_match(v_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
        OR TRY_CAST(v_ts AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
      WHEN lower(v_flag) NOT IN ('true', 'false') THEN 'bad_flag'
    END AS reason,
    CASE WHEN j IS NOT NULL AND j_type = 'OBJECT' AND coalesce(t_id, 'NULL') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN v_id END AS transaction_id,
    v_user AS user_id,
    TRY_CAST(v_amount AS DOUBLE) AS amount,
    v_merchant AS merchant,
    TRY_CAST(v_ts AS TIMESTAMPTZ) AS transaction_timestamp,
    lower(v_flag) = 'true' AS is_fraud_candidate
  FROM fields
)
