-- Loaded lines without nine fields, and fields that have text but no value.
WITH fields AS (SELECT * FROM {{ loaded_claim_fields }})
SELECT file_id, line_no, 'field_count' AS problem, file_path, line AS raw_value
FROM fields
WHERE position = 1 AND field_count <> 9
UNION ALL
SELECT file_id, line_no,
       CASE WHEN position = 4 AND as_number IS NULL THEN 'claim_amount'
            WHEN position = 5 AND as_date IS NULL THEN 'claim_date'
            WHEN position = 9 AND as_timestamp IS NULL THEN 'created_timestamp' END AS problem,
       file_path, value
FROM fields
WHERE value IS NOT NULL AND problem IS NOT NULL
