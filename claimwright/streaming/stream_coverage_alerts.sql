-- Valid records against the active policies.
SELECT * FROM (
    SELECT claim_id, c.policy_id, claim_date, claim_amount, c.source_file,
           CASE WHEN p.policy_id IS NULL THEN 'no_active_policy'
                WHEN (claim_date BETWEEN policy_start_date AND policy_end_date) IS NOT TRUE
                THEN 'outside_period'
                WHEN claim_amount > sum_insured THEN 'above_sum_insured' END AS alert
    FROM {{ checked_claim_rows }} c
    LEFT JOIN {{ policy_silver_refresh }} p
           ON p.policy_id = c.policy_id AND policy_status = 'active'
    WHERE is_valid
)
WHERE alert IS NOT NULL
