SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, customer_id))::INTEGER
           AS country_rank,
       customer_id,
       sum(amount)::DECIMAL(25, 2) AS total_amount,
       total_amount::DOUBLE * 100 / nullif(sum(sum(amount)) OVER (PARTITION BY country), 0)::DOUBLE
           AS share_percentage
FROM unique_customers
JOIN unique_accounts USING (customer_id)
JOIN fact_transactions USING (account_id)
WHERE amount IS NOT NULL
GROUP BY country, customer_id
QUALIFY country_rank <= 10
