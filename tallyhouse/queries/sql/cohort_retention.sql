SELECT cohort_month, date_diff('month', cohort_month, txn_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers::DOUBLE * 100 / cohort_size AS retention_percentage
FROM (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM unique_customers
)
JOIN unique_accounts USING (customer_id)
JOIN dated_transactions USING (account_id)
WHERE txn_month >= cohort_month
GROUP BY cohort_month, txn_month, cohort_size
