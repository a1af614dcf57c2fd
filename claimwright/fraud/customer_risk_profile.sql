-- Gold per customer.
SELECT customer_id, count(*) AS claims, count(DISTINCT policy_id) AS policies,
       sum(claim_amount) AS total_amount,
       count(*) FILTER (fraud_flag = 'HIGH_AMOUNT') AS high_amount_claims,
       count(*) FILTER (fraud_flag = 'FREQUENT_CLAIMS') AS frequent_claims,
       count(*) FILTER (fraud_flag = 'OUTSIDE_POLICY') AS outside_policy_claims,
       max(risk_score) AS max_risk_score, max(claim_date) AS last_claim_date,
       first(fraud_flag ORDER BY claim_date DESC NULLS LAST, claim_id DESC NULLS LAST)
           AS last_fraud_flag
FROM {{ claims_gold_scoring }}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
