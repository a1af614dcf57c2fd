-- Each record counted in the seven weeks that contain it.
SELECT hospital_id,
       timezone('UTC', (timezone('UTC', created_timestamp)::DATE - back)::TIMESTAMP)
           AS window_start,
       count(*) AS records, sum(claim_amount) AS total_amount, max(claim_amount) AS max_amount
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM claims_bronze)
WHERE hospital_id IS NOT NULL AND created_timestamp IS NOT NULL AND claim_amount > 0
GROUP BY hospital_id, window_start
HAVING count(*) >= 5
