SELECT transaction_id, account_id, transaction_date,
       count(*) OVER last_day AS count_24h,
       coalesce(sum(amount) OVER last_day, 0)::DECIMAL(25, 2) AS amount_24h,
       count(*) OVER last_month AS count_30d,
       coalesce(sum(amount) OVER last_month, 0)::DECIMAL(25, 2) AS amount_30d,
       max(transaction_date) OVER ever AS prev_txn_at
FROM dated_transactions
WHERE account_id IS NOT NULL
WINDOW last_day AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
), last_month AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING
), ever AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
