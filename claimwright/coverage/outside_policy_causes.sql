-- The first reason why each claim lacks active cover.
SELECT * FROM (
    SELECT claim_id, c.policy_id, claim_date,
           CASE WHEN c.policy_id IS NULL THEN 'no_policy_id'
                WHEN known.policy_id IS NULL THEN 'unknown_policy'
                WHEN p.policy_id IS NULL THEN 'invalid_policy'
                WHEN claim_date IS NULL THEN 'no_claim_date'
                WHEN claim_date < policy_start_date THEN 'before_start'
                WHEN claim_date > policy_end_date THEN 'after_end'
                WHEN policy_end_date < DATE '2025-12-31' THEN 'expired_since' END AS cause
    FROM {{ current_claims }} c
    LEFT JOIN (SELECT DISTINCT policy_id FROM policy_raw) known ON known.policy_id = c.policy_id
    LEFT JOIN {{ current_policies }} p ON p.policy_id = c.policy_id
)
WHERE cause IS NOT NULL
