SELECT d.txn_day,
       (sum(amount) FILTER (t.txn_day = d.txn_day))::DECIMAL(25, 2) AS daily_volume,
       sum(amount)::DECIMAL(25, 2) AS volume_30d,
       count(*) AS txn_count_30d,
       (count(*) FILTER (is_fraud))::DOUBLE * 100 / count(*) AS fraud_rate_30d
FROM (SELECT DISTINCT txn_day FROM dated_transactions) d
JOIN dated_transactions t ON t.txn_day BETWEEN d.txn_day - 29 AND d.txn_day
GROUP BY d.txn_day
