WITH numbered AS (
    SELECT row_number() OVER () AS row_no, transaction_id, account_id, typed_time
    FROM checked_transactions
    WHERE typed_time IS NOT NULL
), statuses AS (
    SELECT account_id, drop_date, status, 'staged' AS source FROM stg_accounts
    UNION ALL
    SELECT account_id, DATE '-infinity', status, 'stored' FROM dim_accounts
)
SELECT transaction_id, t.account_id, typed_time AS transaction_date, status,
       coalesce(source, 'unknown') AS status_source
FROM numbered t
LEFT JOIN statuses s ON s.account_id = t.account_id AND s.drop_date <= typed_time::DATE
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY s.drop_date DESC, status DESC) = 1
