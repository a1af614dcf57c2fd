-- Each day against the eight same weekdays before it.
WITH days AS (SELECT * FROM {{ claims_daily_kpi }} WHERE claim_date IS NOT NULL)
SELECT d.claim_date, d.total_claims,
       avg(coalesce(b.total_claims, 0)) AS baseline_mean,
       stddev_samp(coalesce(b.total_claims, 0)) AS baseline_stddev,
       baseline_stddev > 0 AND abs(d.total_claims - baseline_mean) > 3 * baseline_stddev
           AS is_anomaly
FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS back FROM days) d
LEFT JOIN days b ON b.claim_date = d.claim_date - d.back
GROUP BY d.claim_date, d.total_claims
