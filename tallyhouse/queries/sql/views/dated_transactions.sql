-- Transactions that have a time, with its day and month.
SELECT *, transaction_date::DATE AS txn_day,
       date_trunc('month', transaction_date)::DATE AS txn_month
FROM fact_transactions
WHERE transaction_date IS NOT NULL
