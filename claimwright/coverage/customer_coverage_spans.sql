-- A span starts where the day before is uncovered; a policy belongs to the last such start.
WITH policies AS (
    SELECT * FROM {{ current_policies }} WHERE policy_start_date <= policy_end_date
), starts AS (
    SELECT DISTINCT customer_id, policy_start_date AS span_start
    FROM policies p
    WHERE NOT EXISTS (
        SELECT 1 FROM policies o
        WHERE o.customer_id = p.customer_id
          AND p.policy_start_date - 1 BETWEEN o.policy_start_date AND o.policy_end_date
    )
)
SELECT p.customer_id, span_start, max(policy_end_date) AS span_end, count(*) AS policies,
       (span_start - lag(span_end) OVER (PARTITION BY p.customer_id ORDER BY span_start) - 1)::INT
           AS lapse_days
FROM policies p
ASOF JOIN starts s ON p.customer_id = s.customer_id AND p.policy_start_date >= s.span_start
GROUP BY p.customer_id, span_start
