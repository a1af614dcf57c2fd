-- The KPIs of all claims after ingestion, provided the policies are fresh.
SELECT *
FROM {{ claims_daily_kpi with claims_bronze = claim_rows_after_ingest,
                              policy_silver_refresh = policy_daily_run }}
WHERE EXISTS (
    SELECT 1 FROM {{ policy_daily_run }}
    WHERE policy_status = 'active' AND ingestion_date >= TIMESTAMPTZ '2025-12-31 00:00:00+00'
)
