-- Hospitals by their share of flagged claims.
SELECT hospital_id, count(*) AS claims, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (fraud_flag <> 'NORMAL') AS flagged,
       coalesce(sum(claim_amount) FILTER (fraud_flag <> 'NORMAL'), 0) AS flagged_amount,
       flagged / claims AS flagged_rate,
       rank() OVER (ORDER BY flagged_rate DESC) AS risk_rank
FROM {{ scored_claims }}
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id
HAVING count(*) >= 20
