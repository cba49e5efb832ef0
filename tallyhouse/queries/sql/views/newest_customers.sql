-- The winning staged row of each customer id.
SELECT * FROM checked_customers
WHERE fits AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY drop_date DESC, first_name DESC, last_name DESC, email DESC, address DESC, city DESC,
             country DESC, join_date DESC
) = 1
