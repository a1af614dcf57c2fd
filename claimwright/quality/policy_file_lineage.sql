-- What rests on each policy file.
WITH files AS (
    SELECT source_file AS policy_source_file, count(*) AS records FROM policy_raw GROUP BY ALL
), in_use AS (
    SELECT source_file AS policy_source_file, count(*) AS active_policies
    FROM {{ policy_silver_refresh }} WHERE policy_status = 'active' GROUP BY ALL
)
SELECT policy_source_file, records, coalesce(max(active_policies), 0) AS active_policies,
       count(fraud_flag) AS claims, count(DISTINCT claim_source_file) AS claim_deliveries,
       coalesce(sum(claim_amount), 0) AS claim_amount,
       count(*) FILTER (fraud_flag <> 'NORMAL') AS flagged_claims
FROM files
LEFT JOIN in_use USING (policy_source_file)
LEFT JOIN {{ scored_claims }} USING (policy_source_file)
GROUP BY policy_source_file, records
