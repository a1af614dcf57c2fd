-- The raw policy rows known at the previous close.
SELECT * FROM policy_raw WHERE ingestion_date < TIMESTAMPTZ '2025-12-01 00:00:00+00'
