-- Bronze rows with their place in the order of precedence; the lowest place is the newest version.
SELECT *,
       row_number() OVER (
           ORDER BY created_timestamp DESC NULLS LAST, claim_id DESC NULLS LAST,
                    policy_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                    claim_amount DESC NULLS LAST, claim_date DESC NULLS LAST,
                    claim_type DESC NULLS LAST, hospital_id DESC NULLS LAST,
                    diagnosis_code DESC NULLS LAST, source_file DESC, landed_at DESC
       ) AS place
FROM {{ claims_bronze }}
