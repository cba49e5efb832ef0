-- Customers who own an account, with each balance counted once.
SELECT customer_id, first_name, last_name, country, sum(balance) AS total_balance
FROM unique_customers JOIN unique_accounts USING (customer_id)
GROUP BY ALL
