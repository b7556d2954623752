WITH per AS (SELECT merchant, (CASE WHEN max(CASE WHEN total_volume IS NULL THEN 0.0 WHEN isnan(total_volume) OR abs(total_volume) >= 1e11 THEN 'inf'::DOUBLE ELSE abs(total_volume * 10000 - round(total_volume * 10000)) END) <= 0.001 THEN sum(CASE WHEN NOT isnan(total_volume) AND abs(total_volume) < 1e11 THEN round(total_volume * 10000)::BIGINT END)::DOUBLE / 10000.0::DOUBLE ELSE sum(total_volume) END) AS total_volume,
                    sum(transaction_count)::BIGINT AS transaction_count
             FROM merchant_hours_prior GROUP BY merchant)
SELECT row_number() OVER (ORDER BY total_volume DESC, merchant)::BIGINT AS rank, merchant, total_volume,
       transaction_count
FROM per ORDER BY total_volume DESC, merchant LIMIT 10
