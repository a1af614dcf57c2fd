-- Bronze after ingesting the files it lacks.
SELECT * FROM claims_bronze
UNION ALL
SELECT * FROM {{ claims_bronze_ingest }}
WHERE source_file NOT IN (SELECT source_file FROM claims_bronze)
