-- The fate of each file's records.
SELECT source_file, count(*) AS received, count(*) FILTER (NOT survives) AS superseded,
       count(*) FILTER (survives AND error_reason = 'Invalid claim amount') AS invalid_amount,
       count(*) FILTER (survives AND error_reason = 'Missing policy_id') AS missing_policy,
       count(*) FILTER (survives AND is_valid) AS accepted,
       (invalid_amount + missing_policy) / (received - superseded) AS reject_rate
FROM {{ competing_claim_rows }}
GROUP BY source_file
