-- Each claim date joined to every policy that covers it.
SELECT claim_date, count(policy_id) AS policies, coalesce(sum(sum_insured), 0) AS total_insured,
       claims, 1000 * claims / nullif(count(policy_id), 0) AS claims_per_1000
FROM (
    SELECT claim_date, count(*) AS claims
    FROM {{ current_claims }} WHERE claim_date IS NOT NULL GROUP BY claim_date
)
LEFT JOIN {{ current_policies }} ON claim_date BETWEEN policy_start_date AND policy_end_date
GROUP BY claim_date, claims
