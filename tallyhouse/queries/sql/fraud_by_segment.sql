SELECT CASE WHEN total_balance > 50000 AND txns > 50 THEN 'High Value - Active'
            WHEN total_balance > 50000 THEN 'High Value - Inactive'
            WHEN txns > 50 THEN 'Active User'
            ELSE 'Standard User' END AS customer_segment,
       country,
       count(*) AS customer_count,
       count(*) FILTER (frauds > 0) AS affected_customers,
       sum(txns)::BIGINT AS total_transactions,
       sum(frauds)::BIGINT AS fraud_transactions,
       coalesce(sum(loss), 0)::DECIMAL(25, 2) AS fraud_amount,
       sum(frauds)::DOUBLE * 100 / nullif(sum(txns), 0) AS fraud_rate_percentage
FROM (
    SELECT customer_id, country, total_balance, count(transaction_id) AS txns,
           count(*) FILTER (is_fraud) AS frauds, sum(amount) FILTER (is_fraud) AS loss
    FROM account_holders
    JOIN unique_accounts USING (customer_id)
    LEFT JOIN fact_transactions USING (account_id)
    GROUP BY ALL
)
GROUP BY ALL
