-- The greatest row of each customer id.
SELECT * FROM dim_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY first_name DESC, last_name DESC, email DESC, address DESC, city DESC, country DESC,
             join_date DESC
) = 1
