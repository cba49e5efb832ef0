SELECT account_id, txn_month, count(*) AS txn_count,
       sum(if(transaction_type = 'Deposit', money, 0))::DECIMAL(25, 2) AS deposits,
       sum(if(transaction_type = 'Withdrawal', money, 0))::DECIMAL(25, 2) AS withdrawals,
       sum(if(transaction_type = 'Transfer', money, 0))::DECIMAL(25, 2) AS transfers,
       sum(if(transaction_type = 'Payment', money, 0))::DECIMAL(25, 2) AS payments,
       sum(if(transaction_type = 'Fee', money, 0))::DECIMAL(25, 2) AS fees,
       (sum(money) - deposits - withdrawals - transfers - payments - fees)::DECIMAL(25, 2)
           AS other_amount,
       sum(money)::DECIMAL(25, 2) AS total_volume,
       (sum(sum(money)) OVER (PARTITION BY account_id ORDER BY txn_month))::DECIMAL(25, 2)
           AS cumulative_volume
FROM (SELECT *, coalesce(amount, 0) AS money FROM dated_transactions)
WHERE account_id IS NOT NULL
GROUP BY account_id, txn_month
