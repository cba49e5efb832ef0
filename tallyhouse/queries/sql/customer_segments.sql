SELECT *,
       CASE WHEN total_balance > 50000 AND total_transactions > 50 THEN 'High Value - Active'
            WHEN total_balance > 50000 THEN 'High Value - Inactive'
            WHEN total_transactions > 50 THEN 'Active User'
            ELSE 'Standard User' END AS customer_segment
FROM joined_holders
