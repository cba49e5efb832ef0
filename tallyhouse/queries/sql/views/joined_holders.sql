-- Totals over the plain join of customers, accounts and transactions.
SELECT customer_id, first_name, last_name, sum(balance)::DECIMAL(25, 2) AS total_balance,
       count(transaction_id) AS total_transactions, sum(amount)::DECIMAL(25, 2) AS total_spent
FROM dim_customers
JOIN dim_accounts USING (customer_id)
LEFT JOIN fact_transactions USING (account_id)
GROUP BY ALL
