-- Control totals of two exported copies of gold and one of the KPIs.
SELECT claim_date,
       2 * count(*) AS gold_rows,
       2 * sum(claim_amount) AS gold_amount,
       1::BIGINT AS kpi_rows,
       count(claim_id) AS total_claims,
       sum(claim_amount) AS total_claim_amount,
       count(*) FILTER (fraud_flag <> 'NORMAL') AS fraud_cases
FROM {{ claims_gold_scoring }}
GROUP BY claim_date
