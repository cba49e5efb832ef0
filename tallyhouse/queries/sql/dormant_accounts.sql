SELECT a.account_id, customer_id, balance, max(transaction_date) AS last_txn_at,
       (DATE '2024-06-30' - coalesce(max(txn_day), open_date))::INTEGER AS idle_days
FROM unique_accounts a
LEFT JOIN dated_transactions t ON t.account_id = a.account_id AND txn_day <= '2024-06-30'
WHERE status = 'Active'
GROUP BY a.account_id, customer_id, balance, open_date
HAVING idle_days > 90
