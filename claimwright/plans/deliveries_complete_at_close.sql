-- The bronze rows of deliveries that had landed in full by the previous close.
SELECT * FROM claims_bronze
QUALIFY max(landed_at) OVER (PARTITION BY source_file) < TIMESTAMPTZ '2025-12-01 00:00:00+00'
