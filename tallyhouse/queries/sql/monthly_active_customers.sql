WITH used AS (
    SELECT DISTINCT txn_month, account_id, customer_id
    FROM dated_transactions LEFT JOIN unique_accounts USING (account_id)
), with_history AS (
    SELECT *, (
        SELECT max(e.txn_month) FROM used e
        WHERE e.customer_id = u.customer_id AND e.txn_month < u.txn_month
    ) + INTERVAL 1 MONTH AS month_after_last
    FROM used u
)
SELECT txn_month,
       count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (month_after_last IS NULL) AS new_customers,
       count(DISTINCT customer_id) FILTER (month_after_last = txn_month) AS retained_customers,
       active_customers - new_customers - retained_customers AS returning_customers
FROM with_history
GROUP BY txn_month
