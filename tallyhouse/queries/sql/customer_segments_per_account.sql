SELECT customer_id, first_name, last_name, total_balance::DECIMAL(25, 2) AS total_balance,
       count(transaction_id) AS total_transactions,
       sum(amount)::DECIMAL(25, 2) AS total_spent,
       CASE WHEN total_balance > 50000 AND total_transactions > 50 THEN 'High Value - Active'
            WHEN total_balance > 50000 THEN 'High Value - Inactive'
            WHEN total_transactions > 50 THEN 'Active User'
            ELSE 'Standard User' END AS customer_segment
FROM account_holders
JOIN unique_accounts USING (customer_id)
LEFT JOIN fact_transactions USING (account_id)
GROUP BY customer_id, first_name, last_name, total_balance
