-- Totals of the claims whose latest version is valid.
SELECT claim_date, count(*) AS total_claims, sum(claim_amount) AS total_claim_amount
FROM {{ current_claims }}
WHERE coalesce(claim_amount > 0, true) AND policy_id IS NOT NULL
GROUP BY claim_date
