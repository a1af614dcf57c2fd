-- Every claim against every claim of the same case with a smaller id.
WITH claims AS (SELECT * FROM {{ current_claims }} WHERE claim_amount > 0)
SELECT c.claim_id, customer_id, c.claim_date, c.claim_amount, count(*) AS matches,
       min(o.claim_id) AS first_match_id
FROM claims c JOIN claims o USING (customer_id, hospital_id, diagnosis_code)
WHERE o.claim_id < c.claim_id AND abs(c.claim_date - o.claim_date) <= 3
  AND abs(c.claim_amount - o.claim_amount) * 50 <= greatest(c.claim_amount, o.claim_amount)
GROUP BY ALL
