SELECT customer_id, first_name, last_name, email, address, city, country,
       typed_day AS join_date,
       if(customer_id IN (SELECT customer_id FROM dim_customers), 'updated', 'inserted')
           AS merge_action
FROM newest_customers
UNION ALL
SELECT *, 'kept' FROM dim_customers ANTI JOIN newest_customers USING (customer_id)
