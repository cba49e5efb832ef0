WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM dim_customers
    UNION
    SELECT customer_id, 'address', lower(trim(address, ' ')) FROM dim_customers
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS hub
    FROM contacts WHERE contact <> ''
), edges (here, there) AS (
    SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes
), reach (origin, node) AS (
    SELECT customer_id, customer_id FROM dim_customers
    WHERE customer_id NOT IN (SELECT here FROM edges WHERE there < here)
    UNION
    SELECT origin, there FROM reach JOIN edges ON here = node WHERE there > origin
)
SELECT node AS customer_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY node
