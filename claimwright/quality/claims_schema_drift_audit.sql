-- Each file's header names against the pinned ones.
WITH headers AS (
    SELECT f.file_id, f.file_path, string_split(l.line, ',') AS names,
           ['claim_id', 'policy_id', 'customer_id', 'claim_amount', 'claim_date', 'claim_type',
            'hospital_id', 'diagnosis_code', 'created_timestamp'] AS pinned
    FROM claim_files f
    LEFT JOIN {{ delivered_lines with deliveries = claim_files }} l
           ON l.file_id = f.file_id AND l.is_first
), compared AS (
    SELECT *, [n FOR n IN names IF NOT list_contains(pinned, n)] AS added,
           [n FOR n IN pinned IF NOT list_contains(names, n)] AS lost
    FROM headers
)
SELECT file_id, file_path,
       CASE WHEN names IS NULL THEN 'empty' WHEN len(added) > 0 THEN 'new_columns'
            WHEN len(lost) > 0 THEN 'missing_columns' WHEN names <> pinned THEN 'reordered'
            ELSE 'ok' END AS status,
       CASE WHEN len(added) > 0 THEN array_to_string(added, ',') END AS new_columns,
       CASE WHEN len(lost) > 0 THEN array_to_string(lost, ',') END AS missing_columns
FROM compared
