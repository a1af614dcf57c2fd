-- The ten newest arrivals.
SELECT row_number() OVER (
           ORDER BY landed_at DESC, claim_id DESC NULLS LAST, policy_id DESC NULLS LAST,
                    customer_id DESC NULLS LAST, claim_amount DESC NULLS LAST,
                    claim_date DESC NULLS LAST, claim_type DESC NULLS LAST,
                    hospital_id DESC NULLS LAST, diagnosis_code DESC NULLS LAST,
                    created_timestamp DESC NULLS LAST, source_file DESC
       )::INT AS position, *
FROM claims_bronze
QUALIFY position <= 10
