SELECT t.*, date_trunc('month', transaction_date)::DATE AS txn_month,
       a.customer_id, account_type, status AS account_status, city, country
FROM fact_transactions t
LEFT JOIN unique_accounts a USING (account_id)
LEFT JOIN unique_customers USING (customer_id)
