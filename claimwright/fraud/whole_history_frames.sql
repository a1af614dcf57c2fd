-- Enriched claims with their customer's mean amount and claim count over the longest frame.
SELECT *,
       avg(claim_amount) OVER frame AS avg_claim_amount,
       count(claim_id) OVER frame AS claim_count_30d
FROM {{ claims_policy_merge }}
WINDOW frame AS (
    PARTITION BY customer_id ORDER BY claim_date - DATE '1970-01-01' NULLS FIRST
    RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW
)
