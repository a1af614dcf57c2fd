-- One row per line of the files whose changed header names only known columns, none twice.
WITH fields AS (
    SELECT *, string_split(header, ',') AS names, names[position] AS name,
           ['claim_id', 'policy_id', 'customer_id', 'claim_amount', 'claim_date', 'claim_type',
            'hospital_id', 'diagnosis_code', 'created_timestamp'] AS pinned
    FROM {{ typed_values with texts = claim_field_texts }}
    WHERE is_first_delivery AND NOT is_first
)
SELECT max(value) FILTER (name = 'claim_id') AS claim_id,
       max(value) FILTER (name = 'policy_id') AS policy_id,
       max(value) FILTER (name = 'customer_id') AS customer_id,
       max(as_number) FILTER (name = 'claim_amount') AS claim_amount,
       max(as_date) FILTER (name = 'claim_date') AS claim_date,
       max(value) FILTER (name = 'claim_type') AS claim_type,
       max(value) FILTER (name = 'hospital_id') AS hospital_id,
       max(value) FILTER (name = 'diagnosis_code') AS diagnosis_code,
       max(as_timestamp) FILTER (name = 'created_timestamp') AS created_timestamp,
       max(value) FILTER (name = 'channel') AS channel,
       max(value) FILTER (name = 'provider_id') AS provider_id,
       file_path AS source_file,
       landed_at
FROM fields
WHERE names <> pinned AND list_unique(names) = len(names)
  AND list_has_all(pinned || ['channel', 'provider_id'], names)
GROUP BY file_path, landed_at, line_no
