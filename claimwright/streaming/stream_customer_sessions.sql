-- Records numbered by the silences before them.
WITH gaps AS (
    SELECT *, epoch_us(created_timestamp) - epoch_us(lag(created_timestamp) OVER w) AS gap
    FROM claims_bronze
    WHERE customer_id IS NOT NULL AND created_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY created_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 86400e6) OVER w AS session
    FROM gaps
    WINDOW w AS (PARTITION BY customer_id ORDER BY created_timestamp)
)
SELECT customer_id, min(created_timestamp) AS first_at, max(created_timestamp) AS last_at,
       count(*) AS records, coalesce(sum(claim_amount) FILTER (claim_amount > 0), 0) AS total_amount
FROM numbered
GROUP BY customer_id, session
