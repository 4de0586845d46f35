WITH per_name AS (
    SELECT customer_id, customer_name, count(*) AS rows FROM stg_customers GROUP BY 1, 2
),
per_id AS (SELECT customer_id, count(*) AS names FROM per_name GROUP BY 1)
SELECT n.customer_id, n.customer_name, n.rows, i.names
FROM per_name n JOIN per_id i ON n.customer_id = i.customer_id
WHERE i.names >= 2
