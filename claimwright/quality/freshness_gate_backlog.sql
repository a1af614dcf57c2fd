-- Each delivery with the first ten-minute run after it that finds an active policy of its own day.
WITH marks AS (
    SELECT day, timezone('UTC', day + to_minutes(10 * step)) AS mark
    FROM (SELECT DISTINCT timezone('UTC', ingestion_date)::DATE AS day FROM policy_raw),
         range(144) steps(step)
), passing AS (
    SELECT DISTINCT mark
    FROM marks JOIN {{ usable_policy_rows }}
      ON timezone('UTC', ingestion_date)::DATE = day AND ingestion_date <= mark
    WHERE mark <= TIMESTAMPTZ '2025-12-31 23:50:00+00'
    QUALIFY policy_end_date >= day AND row_number() OVER (
        PARTITION BY mark, policy_id
        ORDER BY ingestion_date DESC, customer_id DESC, policy_start_date DESC, policy_end_date DESC
    ) = 1
), deliveries AS (
    SELECT source_file, landed_at, count(*) AS records FROM claims_bronze GROUP BY ALL
)
SELECT source_file, landed_at, records, mark AS released_at,
       greatest(0, (epoch_us(coalesce(mark, TIMESTAMPTZ '2026-01-01 00:00:00+00'))
                    - epoch_us(landed_at)) // 600000000) AS blocked_runs,
       (epoch_us(mark) - epoch_us(landed_at)) / 3.6e9 AS wait_hours
FROM deliveries ASOF LEFT JOIN passing ON landed_at <= mark
