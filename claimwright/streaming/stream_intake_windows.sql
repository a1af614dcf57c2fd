-- Records and rejects per ten minutes.
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, timezone('UTC', created_timestamp)))
           AS window_start,
       count(*) AS records,
       count(*) FILTER (error_reason = 'Invalid claim amount') AS invalid_amount,
       count(*) FILTER (error_reason = 'Missing policy_id') AS missing_policy,
       coalesce(sum(claim_amount) FILTER (is_valid), 0) AS valid_amount
FROM {{ checked_claim_rows }}
WHERE created_timestamp IS NOT NULL
GROUP BY window_start
