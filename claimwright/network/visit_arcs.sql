-- Customers and hospitals that share claims, in both directions.
WITH edges AS (
    SELECT customer_id, hospital_id, count(*) AS claims
    FROM {{ current_claims }}
    WHERE customer_id IS NOT NULL AND hospital_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'customer' AS node_type, customer_id AS node_id,
       'hospital' AS other_type, hospital_id AS other_id, claims
FROM edges
UNION ALL
SELECT 'hospital', hospital_id, 'customer', customer_id, claims FROM edges
