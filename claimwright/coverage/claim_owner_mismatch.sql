-- Claims by anyone but the policy's holder, per policy and claimant.
SELECT m.*,
       EXISTS (
           SELECT 1 FROM policy_raw r
           WHERE r.policy_id = m.policy_id AND r.customer_id = m.claimant_id
       ) AS ever_holder
FROM (
    SELECT policy_id, c.customer_id AS claimant_id, p.customer_id AS holder_id, count(*) AS claims,
           coalesce(sum(claim_amount) FILTER (claim_amount > 0), 0) AS claim_amount
    FROM {{ current_claims }} c JOIN {{ current_policies }} p USING (policy_id)
    WHERE c.customer_id <> p.customer_id
    GROUP BY ALL
) m
