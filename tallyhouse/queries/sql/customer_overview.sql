WITH holdings AS (
    SELECT customer_id, count(account_id) AS account_count,
           count(*) FILTER (status = 'Active') AS active_accounts,
           sum(balance)::DECIMAL(25, 2) AS total_balance
    FROM unique_customers LEFT JOIN unique_accounts USING (customer_id)
    GROUP BY ALL
), owned AS (
    SELECT customer_id, t.* FROM fact_transactions t JOIN unique_accounts USING (account_id)
), favourites AS (
    SELECT customer_id, merchant_name AS top_merchant
    FROM owned
    WHERE merchant_name IS NOT NULL
    GROUP BY customer_id, merchant_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_name) = 1
)
SELECT holdings.*,
       count(transaction_id) AS txn_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       min(transaction_date) AS first_txn_at,
       max(transaction_date) AS last_txn_at,
       count(DISTINCT merchant_name) AS merchant_count,
       top_merchant
FROM holdings LEFT JOIN owned USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
