-- Chains walked forward from the policies that renew nothing.
WITH RECURSIVE policies AS (
    SELECT * FROM {{ current_policies }} WHERE policy_start_date <= policy_end_date
), links AS (
    SELECT p.policy_id, p.policy_start_date, min(o.policy_id) AS previous_policy_id
    FROM policies p
    LEFT JOIN policies o
           ON o.customer_id = p.customer_id AND o.policy_end_date = p.policy_start_date - 1
    GROUP BY ALL
), chains AS (
    SELECT policy_id, previous_policy_id, policy_id AS first_policy_id, 0 AS renewals,
           policy_start_date AS insured_since
    FROM links WHERE previous_policy_id IS NULL
    UNION ALL
    SELECT l.policy_id, l.previous_policy_id, first_policy_id, renewals + 1, insured_since
    FROM links l JOIN chains c ON l.previous_policy_id = c.policy_id
)
SELECT * FROM chains
