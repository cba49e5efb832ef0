SELECT grouping(txn_month, account_type, transaction_type)::INTEGER AS total_level,
       txn_month, account_type, transaction_type,
       count(*) AS txn_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       sum(amount)::DECIMAL(25, 2) AS total_volume,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(25, 2) AS fraud_amount
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS txn_month FROM fact_transactions)
LEFT JOIN unique_accounts USING (account_id)
GROUP BY CUBE (txn_month, account_type, transaction_type)
HAVING count(*) > 0
