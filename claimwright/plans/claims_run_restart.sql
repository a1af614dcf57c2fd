-- Identified gold rows after two runs.
SELECT * FROM {{ claims_gold_scoring with claims_policy_merge = enriched_after_two_runs }}
WHERE claim_id IS NOT NULL
