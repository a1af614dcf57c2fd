-- The gold columns of the scored claims.
SELECT claim_id, customer_id, policy_id, claim_amount, claim_date, avg_claim_amount,
       claim_count_30d, fraud_flag, risk_score, claim_to_sum_ratio, policy_status,
       claim_within_policy, ingestion_time
FROM {{ scored_claims }}
