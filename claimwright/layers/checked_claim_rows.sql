-- Ranked bronze rows with the outcome of standard validation.
SELECT *,
       coalesce(claim_amount > 0, true) AND policy_id IS NOT NULL AS is_valid,
       CASE WHEN claim_amount <= 0 THEN 'Invalid claim amount'
            WHEN policy_id IS NULL THEN 'Missing policy_id' END AS error_reason
FROM {{ ranked_claim_rows }}
