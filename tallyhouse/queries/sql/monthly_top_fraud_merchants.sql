WITH rates AS (
    SELECT txn_month, merchant_name, count(*) AS total_transactions,
           count(*) FILTER (is_fraud) AS fraud_transactions,
           fraud_transactions::DOUBLE * 100 / total_transactions AS fraud_rate_percentage
    FROM dated_transactions
    GROUP BY txn_month, merchant_name
)
SELECT r.txn_month,
       (row_number() OVER (
           PARTITION BY r.txn_month
           ORDER BY r.fraud_rate_percentage DESC, r.merchant_name NULLS LAST
       ))::INTEGER AS month_rank,
       r.* EXCLUDE (txn_month),
       p.fraud_rate_percentage AS prev_rate_percentage
FROM rates r
LEFT JOIN rates p
  ON p.merchant_name IS NOT DISTINCT FROM r.merchant_name
 AND p.txn_month + INTERVAL 1 MONTH = r.txn_month
WHERE r.total_transactions > 10
QUALIFY month_rank <= 10
