WITH quartiles AS (
    SELECT account_id, transaction_type,
           list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fact_transactions
    WHERE amount IS NOT NULL
    GROUP BY account_id, transaction_type
    HAVING count(*) >= 20
)
SELECT transaction_id, t.account_id, t.transaction_type, amount, lower_quartile, upper_quartile
FROM fact_transactions t
JOIN quartiles q
  ON q.account_id = t.account_id AND q.transaction_type IS NOT DISTINCT FROM t.transaction_type
WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
