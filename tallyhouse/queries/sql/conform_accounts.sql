SELECT account_id, customer_id, account_type, typed_money AS balance, typed_day AS open_date,
       status, drop_date
FROM checked_accounts
WHERE fits
