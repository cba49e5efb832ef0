SELECT *,
       CASE WHEN prev_month_volume > 0
            THEN (total_volume - prev_month_volume)::DOUBLE * 100 / prev_month_volume::DOUBLE
            ELSE 0 END AS mom_growth_percentage
FROM (
    SELECT country, txn_month, sum(amount)::DECIMAL(25, 2) AS total_volume, count(*) AS txn_count,
           lag(total_volume) OVER (PARTITION BY country ORDER BY txn_month) AS prev_month_volume
    FROM dated_transactions
    LEFT JOIN unique_accounts USING (account_id)
    LEFT JOIN unique_customers USING (customer_id)
    GROUP BY country, txn_month
)
