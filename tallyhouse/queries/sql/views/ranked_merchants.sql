-- Merchants with more than 10 transactions, numbered by falling fraud rate.
SELECT merchant_name, count(*) AS total_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       sum(amount)::DECIMAL(25, 2) AS total_revenue,
       sum(CASE WHEN is_fraud THEN amount ELSE 0 END)::DECIMAL(25, 2) AS fraud_amount,
       fraud_transactions::DOUBLE * 100 / total_transactions AS fraud_rate_percentage,
       row_number() OVER (ORDER BY fraud_rate_percentage DESC, merchant_name NULLS LAST) AS place
FROM fact_transactions
GROUP BY merchant_name
HAVING count(*) > 10
