-- The second run replaces every identified row of the first; the row without an id stays.
SELECT * FROM {{ claims_policy_merge }}
UNION ALL
SELECT * FROM {{ claims_policy_merge with claims_bronze = deliveries_complete_at_close }}
WHERE claim_id IS NULL
