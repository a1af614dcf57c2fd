-- The KPIs for every subset of three dimensions.
SELECT grouping(claim_month, claim_type, fraud_flag)::INT AS rolled_up, claim_month, claim_type,
       fraud_flag, count(claim_id) AS total_claims, sum(claim_amount) AS total_claim_amount,
       count(*) FILTER (fraud_flag <> 'NORMAL') AS fraud_cases
FROM (SELECT *, date_trunc('month', claim_date)::DATE AS claim_month FROM {{ scored_claims }})
GROUP BY CUBE (claim_month, claim_type, fraud_flag)
HAVING count(*) > 0
