SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER
           AS monetary_score
FROM (
    SELECT customer_id, (DATE '2024-06-30' - max(txn_day))::INTEGER AS recency_days,
           count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
    FROM dated_transactions JOIN unique_accounts USING (account_id)
    WHERE txn_day <= '2024-06-30' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
