-- Unmatched claims joined to the policies that are spelt alike.
WITH policies AS (SELECT policy_id FROM {{ current_policies }})
SELECT c.claim_id, c.policy_id, count(p.policy_id) AS candidates,
       CASE WHEN candidates = 1 THEN min(p.policy_id) END AS repaired_policy_id
FROM {{ current_claims }} c
LEFT JOIN policies p
  ON translate(trim(p.policy_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(c.policy_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE c.policy_id IS NOT NULL AND c.policy_id NOT IN (SELECT policy_id FROM policies)
GROUP BY c.claim_id, c.policy_id
