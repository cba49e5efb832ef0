WITH RECURSIVE hits AS (
    SELECT *, min(account_id) OVER (PARTITION BY merchant_name, txn_month) AS hub
    FROM dated_transactions
    WHERE is_fraud AND account_id IS NOT NULL AND merchant_name IS NOT NULL
), edges (here, there) AS (
    SELECT account_id, hub FROM hits UNION SELECT hub, account_id FROM hits
), reach (origin, node) AS (
    SELECT account_id, account_id FROM hits
    WHERE account_id NOT IN (SELECT here FROM edges WHERE there < here)
    UNION
    SELECT origin, there FROM reach JOIN edges ON here = node WHERE there > origin
), rings AS (
    SELECT node AS account_id, min(origin) AS ring_id FROM reach GROUP BY node
)
SELECT account_id, ring_id, ring_accounts, ring_merchants, ring_fraud_amount
FROM rings
JOIN (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts,
           count(DISTINCT merchant_name) AS ring_merchants,
           sum(amount)::DECIMAL(25, 2) AS ring_fraud_amount
    FROM hits JOIN rings USING (account_id)
    GROUP BY ring_id
) USING (ring_id)
