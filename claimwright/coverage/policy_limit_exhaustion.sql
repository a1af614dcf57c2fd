-- A running total of covered claims per policy.
SELECT claim_id, policy_id, claim_date, claim_amount,
       sum(claim_amount) OVER (PARTITION BY policy_id ORDER BY claim_date, claim_id)
           AS running_total,
       running_total / sum_insured AS used_share,
       running_total - sum_insured > 0.005 AS over_limit
FROM {{ current_claims }} JOIN {{ current_policies }} USING (policy_id)
WHERE claim_amount > 0 AND claim_date BETWEEN policy_start_date AND policy_end_date
