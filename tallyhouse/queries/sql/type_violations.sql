WITH cells AS (
    SELECT 'stg_customers' AS table_name, * FROM (
        UNPIVOT (SELECT customer_id AS row_id, * FROM checked_customers)
        ON customer_id, first_name, last_name, email, city, country, join_date
    )
    UNION ALL BY NAME
    SELECT 'stg_accounts' AS table_name, * FROM (
        UNPIVOT (SELECT account_id AS row_id, * FROM checked_accounts)
        ON account_id, customer_id, account_type, balance, open_date, status
    )
    UNION ALL BY NAME
    SELECT 'stg_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT transaction_id AS row_id, * FROM checked_transactions)
        ON transaction_id, account_id, transaction_type, amount, transaction_date, merchant_name
    )
)
SELECT table_name, row_id, drop_date, name AS column_name, value AS bad_value,
       CASE WHEN name IN ('balance', 'amount') THEN if(typed_money IS NULL, 'bad_number', NULL)
            WHEN name IN ('join_date', 'open_date') THEN if(typed_day IS NULL, 'bad_date', NULL)
            WHEN name = 'transaction_date' THEN if(typed_time IS NULL, 'bad_date', NULL)
            WHEN length(value) > CASE WHEN suffix(name, '_id') THEN 36
                                      WHEN suffix(name, '_type') THEN 50
                                      WHEN name = 'status' THEN 20
                                      WHEN name IN ('email', 'merchant_name') THEN 255
                                      ELSE 100 END THEN 'too_long'
       END AS reason
FROM cells
WHERE reason IS NOT NULL
