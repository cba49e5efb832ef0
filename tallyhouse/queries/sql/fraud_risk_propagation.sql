WITH RECURSIVE ends AS (
    SELECT unnest(['account', 'merchant']) AS node_type,
           unnest([account_id, merchant_name]) AS node_name,
           unnest(['merchant', 'account']) AS other_type,
           unnest([merchant_name, account_id]) AS other_name,
           if(is_fraud, 1, 0) AS flagged
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND merchant_name IS NOT NULL
), spread (step, node_type, node_name, txn_count, own_rate, risk) AS (
    SELECT 0, node_type, node_name, count(*), avg(flagged), avg(flagged)
    FROM ends
    GROUP BY node_type, node_name
    UNION ALL
    SELECT step + 1, e.node_type, e.node_name, count(*), avg(flagged),
           (avg(flagged) + avg(risk)) / 2
    FROM ends e JOIN spread s ON s.node_type = other_type AND s.node_name = other_name
    WHERE step < 10
    GROUP BY step, e.node_type, e.node_name
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 10
