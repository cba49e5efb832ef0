-- Volume on the 30 latest dates with data.
SELECT transaction_date::DATE AS "date", sum(amount)::DECIMAL(25, 2) AS daily_volume
FROM fact_transactions
GROUP BY ALL
ORDER BY 1 DESC NULLS FIRST
LIMIT 30
