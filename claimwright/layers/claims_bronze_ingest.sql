-- One typed row per loaded line.
SELECT max(value) FILTER (position = 1) AS claim_id,
       max(value) FILTER (position = 2) AS policy_id,
       max(value) FILTER (position = 3) AS customer_id,
       max(as_number) FILTER (position = 4) AS claim_amount,
       max(as_date) FILTER (position = 5) AS claim_date,
       max(value) FILTER (position = 6) AS claim_type,
       max(value) FILTER (position = 7) AS hospital_id,
       max(value) FILTER (position = 8) AS diagnosis_code,
       max(as_timestamp) FILTER (position = 9) AS created_timestamp,
       file_path AS source_file,
       landed_at
FROM {{ loaded_claim_fields }}
GROUP BY file_path, landed_at, line_no
