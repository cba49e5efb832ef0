WITH deposits AS (
    SELECT DISTINCT * FROM dated_transactions
    WHERE transaction_type = 'Deposit' AND amount >= 9000 AND amount < 10000
)
SELECT a.account_id, a.txn_day AS alert_day, count(*) AS deposit_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, min(transaction_date) AS first_deposit_at
FROM (SELECT DISTINCT account_id, txn_day FROM deposits) a
JOIN deposits d ON d.account_id = a.account_id AND d.txn_day BETWEEN a.txn_day - 6 AND a.txn_day
GROUP BY ALL
HAVING count(*) >= 3
