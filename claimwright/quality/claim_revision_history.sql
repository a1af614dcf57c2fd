-- Each distinct version of a claim against the one before it.
SELECT claim_id, (row_number() OVER w)::INT AS version, created_timestamp,
       concat_ws(',',
           if(policy_id IS DISTINCT FROM lag(policy_id) OVER w, 'policy_id', NULL),
           if(customer_id IS DISTINCT FROM lag(customer_id) OVER w, 'customer_id', NULL),
           if(claim_amount IS DISTINCT FROM lag(claim_amount) OVER w, 'claim_amount', NULL),
           if(claim_date IS DISTINCT FROM lag(claim_date) OVER w, 'claim_date', NULL),
           if(claim_type IS DISTINCT FROM lag(claim_type) OVER w, 'claim_type', NULL),
           if(hospital_id IS DISTINCT FROM lag(hospital_id) OVER w, 'hospital_id', NULL),
           if(diagnosis_code IS DISTINCT FROM lag(diagnosis_code) OVER w, 'diagnosis_code', NULL)
       ) AS changed_columns,
       lag(claim_amount) OVER w AS old_amount, claim_amount AS new_amount
FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM claims_bronze)
WHERE claim_id IS NOT NULL
WINDOW w AS (
    PARTITION BY claim_id
    ORDER BY created_timestamp NULLS FIRST, policy_id NULLS FIRST, customer_id NULLS FIRST,
             claim_amount NULLS FIRST, claim_date NULLS FIRST, claim_type NULLS FIRST,
             hospital_id NULLS FIRST, diagnosis_code NULLS FIRST
)
QUALIFY version > 1
