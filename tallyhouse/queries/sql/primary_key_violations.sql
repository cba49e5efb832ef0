SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stg_customers', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_accounts', account_id FROM stg_accounts
    UNION ALL SELECT 'stg_transactions', transaction_id FROM stg_transactions
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_accounts', account_id FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', transaction_id FROM fact_transactions
) ids (table_name, key_value)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
