-- Claims, amount and fraud cases per day of treatment.
SELECT claim_date,
       count(claim_id) AS total_claims,
       sum(claim_amount) AS total_claim_amount,
       count(*) FILTER (fraud_flag <> 'NORMAL') AS fraud_cases
FROM {{ claims_gold_scoring }}
GROUP BY claim_date
