-- Every day from the first load to the last.
WITH loaded AS (SELECT *, timezone('UTC', ingestion_date)::DATE AS day FROM policy_raw),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded
)
SELECT load_date, count(DISTINCT ingestion_date) AS loads, count(DISTINCT source_file) AS files,
       count(day) AS records, count(DISTINCT policy_id) AS policies,
       (load_date - max(max(day)) OVER (ORDER BY load_date))::INT AS days_stale
FROM days LEFT JOIN loaded ON day = load_date
GROUP BY load_date
