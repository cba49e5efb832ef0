-- For each day on which an account transacts, its count and amount since 30 days before.
WITH days AS (
    SELECT account_id, txn_day, count(*) AS n, sum(amount) AS amount
    FROM dated_transactions
    GROUP BY ALL
)
SELECT d.account_id, d.txn_day AS alert_day, sum(e.n)::BIGINT AS txn_count,
       sum(e.amount)::DECIMAL(25, 2) AS total_amount
FROM days d JOIN days e
  ON e.account_id = d.account_id AND e.txn_day BETWEEN d.txn_day - 30 AND d.txn_day
GROUP BY ALL
