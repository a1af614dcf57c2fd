-- Each claim with the last policy version loaded by the time it landed.
SELECT c.claim_id, c.policy_id, p.ingestion_date AS policy_loaded_at, p.sum_insured,
       if(c.claim_date BETWEEN p.policy_start_date AND p.policy_end_date, 'YES', 'NO')
           AS claim_within_policy,
       c.claim_amount / p.sum_insured AS claim_to_sum_ratio
FROM {{ current_claims }} c
ASOF LEFT JOIN {{ policy_loads }} p ON c.policy_id = p.policy_id AND c.landed_at >= p.ingestion_date
