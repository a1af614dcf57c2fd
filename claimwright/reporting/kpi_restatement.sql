-- The KPIs now against the KPIs at the previous close.
SELECT coalesce(o.claim_date, n.claim_date) AS claim_date,
       o.total_claims AS old_claims, n.total_claims AS new_claims,
       o.total_claim_amount AS old_amount, n.total_claim_amount AS new_amount,
       o.fraud_cases AS old_fraud_cases, n.fraud_cases AS new_fraud_cases,
       CASE WHEN old_claims IS NULL THEN 'added'
            WHEN new_claims IS NULL THEN 'removed'
            WHEN old_claims <> new_claims OR old_fraud_cases <> new_fraud_cases
              OR abs(coalesce(old_amount, 0) - coalesce(new_amount, 0)) > 0.005 THEN 'restated'
            ELSE 'unchanged' END AS change_kind
FROM {{ claims_daily_kpi with claims_gold_scoring = gold_at_close }} o
FULL JOIN {{ claims_daily_kpi }} n ON o.claim_date IS NOT DISTINCT FROM n.claim_date
