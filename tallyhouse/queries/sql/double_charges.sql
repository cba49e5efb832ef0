SELECT transaction_id, account_id, merchant_name, amount, transaction_date,
       lag(transaction_id) OVER charge AS prev_transaction_id,
       lag(transaction_date) OVER charge AS prev_txn_at
FROM unique_transactions
WHERE account_id IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
  AND amount > 0
WINDOW charge AS (
    PARTITION BY account_id, merchant_name, amount ORDER BY transaction_date, transaction_id
)
QUALIFY transaction_date <= prev_txn_at + INTERVAL 300 SECONDS
