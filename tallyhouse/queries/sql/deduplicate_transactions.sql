SELECT *
FROM unique_transactions
JOIN (SELECT transaction_id, count(*) AS copies FROM fact_transactions GROUP BY ALL)
USING (transaction_id)
JOIN (
    SELECT transaction_id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM fact_transactions)
    GROUP BY ALL
) USING (transaction_id)
