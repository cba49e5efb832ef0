SELECT report, row_count, coalesce(txns, 0)::BIGINT AS txn_count,
       money::DECIMAL(25, 2) AS total_amount
FROM (
    SELECT 'monthly_growth', count(*), sum(txn_count), sum(total_volume) FROM growth_by_month
    UNION ALL
    SELECT 'customer_segments', count(*), sum(total_transactions), sum(total_spent)
    FROM joined_holders
    UNION ALL
    SELECT 'merchant_fraud', count(*), sum(total_transactions), sum(total_revenue)
    FROM ranked_merchants WHERE place <= 20
    UNION ALL
    SELECT 'account_velocity', count(*), sum(txn_count_last_30_days), sum(total_amount_last_30_days)
    FROM busy_accounts
) totals (report, row_count, txns, money)
