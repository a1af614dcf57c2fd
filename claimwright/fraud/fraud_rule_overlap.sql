-- Claims and verdicts per combination of the three rules.
SELECT coalesce(claim_amount > 3 * avg_claim_amount, false) AS high_amount,
       claim_count_30d > 3 AS frequent,
       claim_within_policy = 'NO' AS outside_policy,
       count(*) AS claims, count(is_fraud) AS reviewed, count(*) FILTER (is_fraud) AS confirmed,
       confirmed / nullif(reviewed, 0) AS confirmed_rate
FROM {{ claims_gold_scoring }} LEFT JOIN {{ claim_verdicts }} USING (claim_id)
GROUP BY high_amount, frequent, outside_policy
