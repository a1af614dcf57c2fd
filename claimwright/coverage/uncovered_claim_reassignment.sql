-- Uncovered claims joined to every policy of their customer that covers them.
WITH policies AS (SELECT * FROM {{ current_policies }})
SELECT c.claim_id, c.policy_id, count(*) AS candidates,
       first(p.policy_id ORDER BY p.policy_start_date DESC, p.policy_id) AS suggested_policy_id
FROM {{ current_claims }} c
JOIN policies p ON p.customer_id = c.customer_id
               AND c.claim_date BETWEEN p.policy_start_date AND p.policy_end_date
WHERE NOT EXISTS (
    SELECT 1 FROM policies own
    WHERE own.policy_id = c.policy_id
      AND c.claim_date BETWEEN own.policy_start_date AND own.policy_end_date
)
GROUP BY c.claim_id, c.policy_id
