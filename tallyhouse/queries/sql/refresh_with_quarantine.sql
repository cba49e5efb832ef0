WITH kept_accounts AS (
    SELECT * FROM newest_accounts
    WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM newest_customers)
), kept_transactions AS (
    SELECT * FROM newest_transactions
    WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM kept_accounts)
), funnel (entity, staged, keyed, fitting, winning, loaded, money) AS (
    SELECT 'customers', count(*), count(customer_id), count(customer_id) FILTER (fits),
           (SELECT count(*) FROM newest_customers), (SELECT count(*) FROM newest_customers), NULL
    FROM checked_customers
    UNION ALL
    SELECT 'accounts', count(*), count(account_id), count(account_id) FILTER (fits),
           (SELECT count(*) FROM newest_accounts), (SELECT count(*) FROM kept_accounts),
           (SELECT sum(typed_money) FROM kept_accounts)
    FROM checked_accounts
    UNION ALL
    SELECT 'transactions', count(*), count(transaction_id), count(transaction_id) FILTER (fits),
           (SELECT count(*) FROM newest_transactions), (SELECT count(*) FROM kept_transactions),
           (SELECT sum(typed_money) FROM kept_transactions)
    FROM checked_transactions
)
SELECT entity, outcome, row_count,
       if(outcome = 'loaded', money, NULL)::DECIMAL(25, 2) AS total_amount
FROM (
    SELECT entity, money,
           unnest(['null_key', 'bad_value', 'superseded', 'orphan', 'loaded']) AS outcome,
           unnest([staged - keyed, keyed - fitting, fitting - winning, winning - loaded, loaded])
               AS row_count
    FROM funnel
)
WHERE row_count > 0
