-- Customer ids per segment, over the plain join.
SELECT customer_segment, count(*) AS "count"
FROM (
    SELECT CASE WHEN sum(total_balance) > 50000 AND sum(total_transactions) > 50
                     THEN 'High Value - Active'
                WHEN sum(total_balance) > 50000 THEN 'High Value - Inactive'
                WHEN sum(total_transactions) > 50 THEN 'Active User'
                ELSE 'Standard User' END AS customer_segment
    FROM joined_holders
    GROUP BY customer_id
)
GROUP BY ALL
