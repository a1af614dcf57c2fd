-- Three trailing frames over each customer's claims.
SELECT claim_id, customer_id, claim_date,
       count(*) OVER w7 AS claim_count_7d, avg(amount) OVER w7 AS avg_amount_7d,
       count(*) OVER w30 AS claim_count_30d, avg(amount) OVER w30 AS avg_amount_30d,
       count(*) OVER w90 AS claim_count_90d, avg(amount) OVER w90 AS avg_amount_90d
FROM (SELECT *, if(claim_amount > 0, claim_amount, NULL) AS amount FROM {{ current_claims }})
WINDOW by_day AS (PARTITION BY customer_id ORDER BY claim_date - DATE '1970-01-01' NULLS FIRST),
       w7 AS (by_day RANGE BETWEEN 7 PRECEDING AND CURRENT ROW),
       w30 AS (by_day RANGE BETWEEN 30 PRECEDING AND CURRENT ROW),
       w90 AS (by_day RANGE BETWEEN 90 PRECEDING AND CURRENT ROW)
