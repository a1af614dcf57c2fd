-- The named tables after the run at the previous close and after today's.
SELECT DATE '2025-11-30' AS run_date, *
FROM {{ table_inventory with claims_bronze = deliveries_complete_at_close,
                             policy_silver_refresh = policies_at_close }}
UNION ALL
SELECT DATE '2025-12-31', *
FROM {{ table_inventory with claims_policy_merge = enriched_after_two_runs }}
