-- The bronze rows known at the previous close.
SELECT * FROM claims_bronze WHERE landed_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
