-- One row per declared member of every line of every policy file.
SELECT *, json_extract_string(if(is_object, line, '{}'), '$.' || member) AS value
FROM (
    SELECT *, json_valid(line) AND regexp_matches(line, '^\s*\{') AS is_object,
           unnest(['policy_id', 'customer_id', 'policy_start_date', 'policy_end_date',
                   'sum_insured']) AS member
    FROM {{ delivered_lines with deliveries = policy_files }}
)
