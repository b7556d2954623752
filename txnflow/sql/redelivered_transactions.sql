WITH {parsed_bronze}
SELECT transaction_id, count(*)::BIGINT AS "rows", count(DISTINCT message_id)::BIGINT AS messages,
       count(DISTINCT data)::BIGINT AS payloads, min(publish_time) AS first_publish_time,
       max(publish_time) AS last_publish_time
FROM parsed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
