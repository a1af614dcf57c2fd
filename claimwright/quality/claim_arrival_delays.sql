-- Positions in each month's sorted delays.
WITH months AS (
    SELECT date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month,
           count(*) AS records,
           list_sort(list(
               floor((epoch_us(landed_at) - epoch_us(created_timestamp)) / 60e6)::BIGINT
           )) AS delays
    FROM claims_bronze
    WHERE created_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT landed_month, records,
       delays[(records + 1) // 2] AS median_minutes,
       delays[(95 * records + 99) // 100] AS p95_minutes,
       delays[(99 * records + 99) // 100] AS p99_minutes,
       delays[records] AS max_minutes
FROM months
