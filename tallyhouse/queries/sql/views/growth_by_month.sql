-- Monthly volume with growth on the nearest earlier month.
SELECT *,
       CASE WHEN prev_month_volume > 0
            THEN (total_volume - prev_month_volume)::DOUBLE * 100 / prev_month_volume::DOUBLE
            ELSE 0 END AS mom_growth_percentage
FROM (
    SELECT *, lag(total_volume) OVER (ORDER BY txn_month NULLS LAST) AS prev_month_volume
    FROM (
        SELECT date_trunc('month', transaction_date)::TIMESTAMP AS txn_month,
               sum(amount)::DECIMAL(25, 2) AS total_volume, count(*) AS txn_count
        FROM fact_transactions
        GROUP BY ALL
    )
)
