-- Gold scored on whole histories, beside the usual flag.
SELECT whole.*, recent.fraud_flag AS fraud_flag_30d
FROM {{ claims_gold_scoring with claim_frames = whole_history_frames }} whole
JOIN {{ claims_gold_scoring }} recent ON recent.claim_id IS NOT DISTINCT FROM whole.claim_id
