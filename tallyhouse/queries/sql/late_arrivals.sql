SELECT drop_date,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future'
            WHEN delay <= 1 THEN 'on_time' WHEN delay <= 30 THEN 'late'
            ELSE 'very_late' END AS lateness,
       count(*) AS txn_count,
       sum(typed_money)::DECIMAL(25, 2) AS total_amount,
       max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, drop_date - typed_time::DATE AS delay FROM checked_transactions)
GROUP BY ALL
