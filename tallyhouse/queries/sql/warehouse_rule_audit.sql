SELECT unnest(['unknown_account_type', 'unknown_status', 'opened_before_joining']) AS rule_name,
       count(*) AS checked_rows,
       unnest([
           count(*) FILTER (
               account_type NOT IN ('Checking', 'Savings', 'Credit Card', 'Investment')
           ),
           count(*) FILTER (status NOT IN ('Active', 'Closed', 'Frozen')),
           count(*) FILTER (open_date < earliest)
       ]) AS violating_rows
FROM dim_accounts
LEFT JOIN (SELECT customer_id, min(join_date) AS earliest FROM dim_customers GROUP BY ALL)
USING (customer_id)
UNION ALL
SELECT unnest([
           'unknown_transaction_type', 'amount_not_positive',
           'dated_before_opening', 'dated_in_future'
       ]),
       count(*),
       unnest([
           count(*) FILTER (
               transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment', 'Fee')
           ),
           count(*) FILTER (amount <= 0),
           count(*) FILTER (transaction_date::DATE < earliest),
           count(*) FILTER (transaction_date::DATE > '2024-06-30')
       ])
FROM fact_transactions
LEFT JOIN (SELECT account_id, min(open_date) AS earliest FROM dim_accounts GROUP BY ALL)
USING (account_id)
