-- The newest load among the policies active on each run date, and what the gate makes of it.
SELECT run_date, latest_ingestion,
       CASE WHEN latest_ingestion IS NULL THEN 'empty'
            WHEN timezone('UTC', latest_ingestion)::DATE < run_date THEN 'stale'
            ELSE 'fresh' END AS outcome
FROM (
    SELECT run_date, max(ingestion_date) AS latest_ingestion
    FROM (VALUES (DATE '2025-12-31'), (DATE '2026-01-01'), (DATE '2040-01-01')) days(run_date)
    LEFT JOIN {{ current_policies }} ON policy_end_date >= run_date
    GROUP BY run_date
)
