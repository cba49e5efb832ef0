-- Accounts with more than 100 joined transactions since 30 days before the reporting day.
SELECT account_id, first_name, last_name, account_type, count(*) AS txn_count_last_30_days,
       sum(amount)::DECIMAL(25, 2) AS total_amount_last_30_days
FROM dim_accounts JOIN dim_customers USING (customer_id) JOIN fact_transactions USING (account_id)
WHERE transaction_date >= DATE '2024-06-30' - INTERVAL 30 DAYS
GROUP BY ALL
HAVING count(*) > 100
