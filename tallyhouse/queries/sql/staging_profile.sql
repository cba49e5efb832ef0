WITH cells AS (
    SELECT 'stg_customers' AS table_name, *
    FROM stg_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE drop_date)))
    UNION ALL
    SELECT 'stg_accounts', *
    FROM stg_accounts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE drop_date)))
    UNION ALL
    SELECT 'stg_transactions', *
    FROM stg_transactions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE drop_date)))
)
SELECT table_name, drop_date, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY frequency DESC, cell) AS top_value,
       max(frequency) AS top_count
FROM (
    SELECT *, count(cell) OVER (PARTITION BY table_name, drop_date, column_name, cell) AS frequency
    FROM cells
)
GROUP BY ALL
