-- Claims none of whose valid rows survives.
SELECT claim_id, count(*) AS valid_rows, max(claim_amount) AS max_amount,
       min(survivor_id) AS displaced_by
FROM {{ competing_claim_rows }}
WHERE is_valid AND claim_id IS NOT NULL
GROUP BY claim_id
HAVING NOT bool_or(survives)
