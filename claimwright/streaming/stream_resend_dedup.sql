-- Distinct claim records, whatever their delivery.
SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM claims_bronze
