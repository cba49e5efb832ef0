WITH movements AS (SELECT DISTINCT * FROM fact_transactions WHERE amount > 0)
SELECT d.transaction_id, d.account_id, d.transaction_date, d.amount,
       count(*) AS outflow_count, sum(o.amount)::DECIMAL(25, 2) AS outflow_amount
FROM movements d
JOIN movements o
  ON o.account_id = d.account_id
 AND o.transaction_date > d.transaction_date
 AND o.transaction_date <= d.transaction_date + INTERVAL 24 HOURS
WHERE d.transaction_type = 'Deposit' AND d.amount >= 5000
  AND o.transaction_type IN ('Withdrawal', 'Transfer')
GROUP BY d.transaction_id, d.account_id, d.transaction_date, d.amount, d.merchant_name, d.is_fraud
HAVING sum(o.amount) >= d.amount * 0.9
