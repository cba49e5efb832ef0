-- The greatest row of each transaction id.
SELECT * FROM fact_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY account_id DESC, transaction_type DESC, amount DESC, transaction_date DESC,
             merchant_name DESC, is_fraud DESC
) = 1
