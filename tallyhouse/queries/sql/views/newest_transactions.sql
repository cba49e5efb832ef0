-- The winning staged row of each transaction id.
SELECT * FROM checked_transactions
WHERE fits AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY drop_date DESC, account_id DESC, transaction_type DESC, amount DESC,
             transaction_date DESC, merchant_name DESC, is_fraud DESC
) = 1
