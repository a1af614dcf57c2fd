-- Bills that occur under more than one claim id.
SELECT min(claim_id) AS first_claim_id, customer_id, hospital_id, claim_date, claim_amount,
       count(*) AS claims, claim_amount * (count(*) - 1) AS excess_amount
FROM {{ current_claims }}
WHERE claim_amount > 0
  AND customer_id IS NOT NULL AND hospital_id IS NOT NULL AND claim_date IS NOT NULL
GROUP BY customer_id, hospital_id, claim_date, claim_amount
HAVING count(*) > 1
