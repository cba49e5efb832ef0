SELECT CASE WHEN total_balance > 50000 AND earlier > 50 THEN 'High Value - Active'
            WHEN total_balance > 50000 THEN 'High Value - Inactive'
            WHEN earlier > 50 THEN 'Active User'
            ELSE 'Standard User' END AS from_segment,
       CASE WHEN total_balance > 50000 AND later > 50 THEN 'High Value - Active'
            WHEN total_balance > 50000 THEN 'High Value - Inactive'
            WHEN later > 50 THEN 'Active User'
            ELSE 'Standard User' END AS to_segment,
       count(*) AS customer_count,
       count(*)::DOUBLE * 100 / sum(count(*)) OVER (PARTITION BY from_segment) AS share_percentage
FROM (
    SELECT customer_id, total_balance,
           count(*) FILTER (transaction_date < '2024-01-01') AS earlier,
           count(*) FILTER (transaction_date >= '2024-01-01') AS later
    FROM account_holders
    JOIN unique_accounts USING (customer_id)
    LEFT JOIN fact_transactions USING (account_id)
    GROUP BY ALL
)
GROUP BY from_segment, to_segment
