-- Two mixes differ by whatever they do not have in common.
WITH cells AS (
    SELECT date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month,
           column_name, value, count(*) AS records
    FROM claims_bronze
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (claim_type, hospital_id, diagnosis_code))
    GROUP BY ALL
), months AS (
    SELECT landed_month, column_name, sum(records)::BIGINT AS records, count(*) AS different
    FROM cells GROUP BY ALL
), common AS (
    SELECT a.landed_month, a.column_name, a.records AS later, b.records AS earlier
    FROM cells a
    JOIN cells b ON a.landed_month = b.landed_month + INTERVAL 1 MONTH
                AND a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value
)
SELECT m.landed_month, m.column_name, m.records,
       m.different - count(later) AS new_values,
       p.different - count(later) AS vanished_values,
       1 - coalesce(sum(least(later / m.records, earlier / p.records)), 0) AS drift
FROM months m
JOIN months p ON m.landed_month = p.landed_month + INTERVAL 1 MONTH
             AND m.column_name = p.column_name
LEFT JOIN common c ON c.landed_month = m.landed_month AND c.column_name = m.column_name
GROUP BY m.landed_month, m.column_name, m.records, m.different, p.different
