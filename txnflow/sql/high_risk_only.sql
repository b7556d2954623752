SELECT * FROM silver_history WHERE risk_score >= 0.7
