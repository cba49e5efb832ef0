-- The greatest row of each account id.
SELECT * FROM dim_accounts
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY customer_id DESC, account_type DESC, balance DESC, open_date DESC, status DESC
) = 1
