SELECT message_id, transaction_id, amount, is_fraud_candidate,
       CASE WHEN is_fraud_candidate AND amount > 1000 THEN 0.9 WHEN is_fraud_candidate THEN 0.7
            WHEN amount > 500 THEN 0.3 ELSE 0.1 END::DOUBLE AS risk_score
FROM bronze_typed
