SELECT panel, label, item_count, amount::DECIMAL(25, 2) AS amount, fraud_rate_percentage
FROM (
    SELECT 'data_exists' AS panel, count(*) AS item_count FROM fact_transactions
    UNION ALL BY NAME
    SELECT 'total_volume' AS panel, sum(amount) AS amount FROM fact_transactions
    UNION ALL BY NAME
    SELECT 'active_accounts' AS panel, count(*) AS item_count
    FROM dim_accounts WHERE status = 'Active'
    UNION ALL BY NAME
    SELECT 'fraud_count' AS panel, count(*) AS item_count FROM fact_transactions WHERE is_fraud
    UNION ALL BY NAME
    SELECT 'daily_volume' AS panel, "date"::VARCHAR AS label, daily_volume AS amount
    FROM latest_days
    UNION ALL BY NAME
    SELECT 'segment_distribution' AS panel, customer_segment AS label, "count" AS item_count
    FROM segment_sizes
    UNION ALL BY NAME
    SELECT 'top_fraud_merchants' AS panel, merchant_name AS label,
           total_transactions AS item_count, fraud_rate_percentage
    FROM ranked_merchants WHERE place <= 10
)
WHERE panel = 'data_exists' OR EXISTS (SELECT 1 FROM fact_transactions)
