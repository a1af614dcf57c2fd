-- The smallest customer that each customer can reach.
WITH RECURSIVE links AS (SELECT * FROM {{ customer_links }}),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.customer_id, l.other_id FROM reach r JOIN links l ON l.customer_id = r.other_id
), members AS (
    SELECT customer_id, min(other_id) AS cluster_id FROM reach GROUP BY customer_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_customers,
           count(DISTINCT policy_id) AS cluster_policies
    FROM members JOIN {{ policy_ties }} USING (customer_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN sizes USING (cluster_id)
