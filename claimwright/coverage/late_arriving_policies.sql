-- Claim records that landed before their policy's first usable row.
SELECT policy_id, count(*) AS early_records, min(landed_at) AS first_claim_at, first_loaded_at,
       (epoch_us(first_loaded_at) - epoch_us(first_claim_at)) / 3600e6 AS wait_hours
FROM claims_bronze
LEFT JOIN (
    SELECT policy_id, min(ingestion_date) AS first_loaded_at
    FROM {{ usable_policy_rows }} GROUP BY policy_id
) USING (policy_id)
WHERE policy_id IS NOT NULL AND coalesce(landed_at < first_loaded_at, true)
GROUP BY policy_id, first_loaded_at
