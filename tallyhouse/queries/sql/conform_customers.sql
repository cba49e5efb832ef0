SELECT customer_id, first_name, last_name, email, address, city, country,
       typed_day AS join_date, drop_date
FROM checked_customers
WHERE fits
