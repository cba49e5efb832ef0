SELECT count(*) AS fraud_count FROM fact_transactions WHERE is_fraud
