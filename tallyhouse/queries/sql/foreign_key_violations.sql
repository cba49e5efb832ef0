SELECT * FROM (
    SELECT 'stg_accounts', account_id, customer_id
    FROM stg_accounts ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_transactions', transaction_id, account_id
    FROM stg_transactions ANTI JOIN stg_accounts USING (account_id)
    UNION ALL
    SELECT 'dim_accounts', account_id, customer_id
    FROM dim_accounts ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'fact_transactions', transaction_id, account_id
    FROM fact_transactions ANTI JOIN dim_accounts USING (account_id)
) unmatched (table_name, row_id, missing_key)
WHERE missing_key IS NOT NULL
