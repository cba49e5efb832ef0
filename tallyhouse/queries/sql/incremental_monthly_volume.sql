WITH added AS (
    SELECT drop_date, date_trunc('month', typed_time)::DATE AS txn_month, typed_money AS amount
    FROM checked_transactions
    WHERE fits AND transaction_id IS NOT NULL AND typed_time IS NOT NULL
), everything AS (
    SELECT * FROM added UNION ALL SELECT NULL, txn_month, amount FROM dated_transactions
)
SELECT s.drop_date, s.txn_month,
       count(*) FILTER (e.drop_date = s.drop_date) AS added_count,
       (sum(amount) FILTER (e.drop_date = s.drop_date))::DECIMAL(25, 2) AS added_volume,
       count(*) AS txn_count,
       sum(amount)::DECIMAL(25, 2) AS total_volume
FROM (SELECT DISTINCT drop_date, txn_month FROM added) s
JOIN everything e ON e.txn_month = s.txn_month AND coalesce(e.drop_date <= s.drop_date, true)
GROUP BY s.drop_date, s.txn_month
