-- The top twenty unexamined flagged claims per day.
SELECT claim_date,
       row_number() OVER (
           PARTITION BY claim_date ORDER BY risk_score DESC, claim_amount DESC NULLS LAST, claim_id
       )::INT AS position,
       claim_id, customer_id, claim_amount, fraud_flag, risk_score
FROM {{ claims_gold_scoring }}
WHERE claim_id IS NOT NULL AND claim_date IS NOT NULL AND fraud_flag <> 'NORMAL'
  AND claim_id NOT IN (SELECT claim_id FROM claim_reviews)
QUALIFY position <= 20
