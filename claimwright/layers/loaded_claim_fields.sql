-- The typed fields of the data lines that ingestion loads.
SELECT *
FROM {{ typed_values with texts = claim_field_texts }}
WHERE is_first_delivery AND NOT is_first
  AND header = 'claim_id,policy_id,customer_id,claim_amount,claim_date,claim_type,hospital_id,'
            || 'diagnosis_code,created_timestamp'
