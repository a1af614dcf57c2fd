-- The unloaded records of all dated folders, stamped with their folder's date.
SELECT * EXCLUDE (file_path, day),
       timezone('UTC', day + INTERVAL '23 hours 50 minutes') AS ingestion_date,
       file_path AS source_file
FROM (
    SELECT *, try_strptime(regexp_extract(file_path, '(^|/)ingestion_(\d{8})/[^/]*$', 2), '%Y%m%d')
               AS day
    FROM {{ unloaded_policy_records }}
)
WHERE day IS NOT NULL
