-- The size of every layer and the differences between them.
WITH sizes AS (
    SELECT (SELECT count(*) FROM claims_bronze) AS claims_bronze,
           (SELECT count(*) FROM {{ claims_silver_stream }} WHERE is_valid) AS claims_silver,
           (SELECT count(*) FROM {{ claims_silver_stream }} WHERE NOT is_valid) AS claims_rejects,
           (SELECT count(*) FROM {{ claims_policy_merge }}) AS claims_enriched,
           (SELECT count(*) FROM policy_raw) AS policy_raw,
           (SELECT count(*) FROM {{ usable_policy_rows }}) AS usable,
           count(*) FILTER (policy_status = 'active') AS policy_active,
           count(*) FILTER (policy_status = 'inactive') AS policy_inactive
    FROM {{ policy_silver_refresh }}
), stages AS (
    SELECT * EXCLUDE (usable),
           claims_bronze - claims_silver - claims_rejects AS claims_superseded,
           claims_silver - claims_enriched AS merge_duplicates,
           policy_raw - usable AS policy_invalid,
           usable - policy_active - policy_inactive AS policy_superseded
    FROM sizes
)
SELECT stage, row_count FROM stages UNPIVOT (row_count FOR stage IN (COLUMNS(*)))
