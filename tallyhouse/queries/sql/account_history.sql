WITH states AS (
    SELECT * FROM (
        SELECT account_id, status, account_type, customer_id, drop_date AS valid_from
        FROM stg_accounts
        UNION ALL
        SELECT account_id, status, account_type, customer_id, NULL FROM dim_accounts
    )
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, valid_from
        ORDER BY status DESC, account_type DESC, customer_id DESC
    ) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY [status, account_type, customer_id] IS DISTINCT FROM
        lag([status, account_type, customer_id])
            OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
)
SELECT account_id, (row_number() OVER timeline)::INTEGER AS version_no,
       status, account_type, customer_id, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
