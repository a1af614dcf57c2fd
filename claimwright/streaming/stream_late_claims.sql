-- Records more than a day older than the newest that landed before them.
SELECT claim_id, source_file, landed_at, created_timestamp,
       max(created_timestamp) OVER (
           ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS high_mark,
       (epoch_us(high_mark) - epoch_us(created_timestamp)) / 3600e6 AS hours_behind
FROM claims_bronze
QUALIFY hours_behind > 24
