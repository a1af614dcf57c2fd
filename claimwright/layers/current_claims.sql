-- The latest version of each identified claim.
SELECT * EXCLUDE (place)
FROM {{ ranked_claim_rows }}
WHERE claim_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY claim_id)
