-- Gold now against gold at the previous close.
SELECT claim_id, o.fraud_flag AS old_flag, n.fraud_flag AS new_flag,
       o.risk_score AS old_risk_score, n.risk_score AS new_risk_score,
       o.claim_within_policy AS old_within_policy, n.claim_within_policy AS new_within_policy
FROM {{ gold_at_close }} o JOIN {{ claims_gold_scoring }} n USING (claim_id)
WHERE o.fraud_flag <> n.fraud_flag
