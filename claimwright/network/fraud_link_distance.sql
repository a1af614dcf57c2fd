-- Customers reached level by level from those with confirmed fraud.
WITH RECURSIVE links AS (SELECT * FROM {{ customer_links }}),
reached(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM claims_bronze JOIN {{ claim_verdicts }} USING (claim_id)
    WHERE is_fraud AND customer_id IS NOT NULL
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_source_id)
    FROM reached JOIN links USING (customer_id)
    WHERE other_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached
