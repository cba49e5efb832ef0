SELECT sum(amount)::DECIMAL(25, 2) AS total_volume FROM fact_transactions
