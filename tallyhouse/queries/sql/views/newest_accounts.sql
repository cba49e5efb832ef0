-- The winning staged row of each account id.
SELECT * FROM checked_accounts
WHERE fits AND account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY drop_date DESC, customer_id DESC, account_type DESC, balance DESC, open_date DESC,
             status DESC
) = 1
