SELECT count(*) AS row_count, count(*) > 0 AS data_exists FROM fact_transactions
