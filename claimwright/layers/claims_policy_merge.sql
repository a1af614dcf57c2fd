-- The newest silver row per claim id with its active policy.
WITH survivors AS (
    SELECT * FROM {{ checked_claim_rows }}
    QUALIFY place = min(place) OVER (PARTITION BY source_file, customer_id, claim_date)
), newest AS (
    SELECT * FROM survivors WHERE is_valid QUALIFY place = min(place) OVER (PARTITION BY claim_id)
)
SELECT c.claim_id, c.policy_id, c.customer_id, c.claim_amount, c.claim_date, c.claim_type,
       c.hospital_id, c.diagnosis_code, c.created_timestamp,
       p.policy_start_date, p.policy_end_date, p.sum_insured, p.policy_status,
       if(c.claim_date BETWEEN p.policy_start_date AND p.policy_end_date, 'YES', 'NO')
           AS claim_within_policy,
       c.claim_amount / p.sum_insured AS claim_to_sum_ratio,
       true AS is_valid_claim,
       p.policy_id IS NOT NULL AS is_valid_policy,
       p.policy_id IS NOT NULL AS is_joined_successfully,
       c.source_file AS claim_source_file,
       p.source_file AS policy_source_file,
       TIMESTAMPTZ '2025-12-31 23:50:00+00' AS ingestion_time
FROM newest c
LEFT JOIN {{ policy_silver_refresh }} p ON p.policy_id = c.policy_id AND p.policy_status = 'active'
