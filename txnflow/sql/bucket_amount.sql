SELECT message_id, transaction_id, amount,
       CASE WHEN amount < 50 THEN 'Small (<$50)' WHEN amount < 200 THEN 'Medium ($50-$200)'
            WHEN amount < 1000 THEN 'Large ($200-$1000)' ELSE 'Very Large (>$1000)' END AS amount_bucket
FROM bronze_typed
