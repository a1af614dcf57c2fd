-- The first valid arrival after each claim's first invalid one.
WITH records AS (SELECT * FROM {{ checked_claim_rows }} WHERE claim_id IS NOT NULL),
rejected AS (
    SELECT claim_id, count(*) AS invalid_rows, min(landed_at) AS rejected_at
    FROM records WHERE NOT is_valid GROUP BY claim_id
)
SELECT r.*, min(v.landed_at) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(rejected_at)) / 3600e6 AS hours_to_recover
FROM rejected r
LEFT JOIN records v ON v.claim_id = r.claim_id AND v.is_valid AND v.landed_at > r.rejected_at
GROUP BY r.claim_id, invalid_rows, rejected_at
