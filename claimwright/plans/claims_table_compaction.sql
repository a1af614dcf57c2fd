-- Compaction changes no row, so the tables hold all of bronze and what the stream makes of it.
WITH bronze AS (
    SELECT timezone('UTC', landed_at)::DATE AS landing_date, count(*) AS bronze_rows,
           count(DISTINCT source_file) AS deliveries, sum(claim_amount) AS bronze_amount
    FROM claims_bronze
    GROUP BY ALL
), refined AS (
    SELECT timezone('UTC', landed_at)::DATE AS landing_date, is_valid
    FROM {{ claims_silver_stream }}
)
SELECT landing_date, bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (NOT is_valid) AS reject_rows, deliveries, bronze_amount
FROM bronze LEFT JOIN refined USING (landing_date)
GROUP BY ALL
