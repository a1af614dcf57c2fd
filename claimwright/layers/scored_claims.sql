-- Each enriched claim with the first fraud rule it meets and that rule's score.
SELECT *,
       CASE WHEN claim_amount > 3 * avg_claim_amount THEN 'HIGH_AMOUNT'
            WHEN claim_count_30d > 3 THEN 'FREQUENT_CLAIMS'
            WHEN claim_within_policy = 'NO' THEN 'OUTSIDE_POLICY'
            ELSE 'NORMAL' END AS fraud_flag,
       CASE fraud_flag WHEN 'HIGH_AMOUNT' THEN 90 WHEN 'FREQUENT_CLAIMS' THEN 75
                       WHEN 'OUTSIDE_POLICY' THEN 95 ELSE 10 END AS risk_score
FROM {{ claim_frames }}
