-- The unloaded records of the report date's folder.
SELECT * EXCLUDE (file_path), TIMESTAMPTZ '2025-12-31 23:50:00+00' AS ingestion_date,
       file_path AS source_file
FROM {{ unloaded_policy_records }}
WHERE contains(file_path, '/ingestion_20251231/')
