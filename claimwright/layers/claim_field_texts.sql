-- One row per field of every line of every claim file.
SELECT * EXCLUDE (fields), len(fields) AS field_count,
       generate_subscripts(fields, 1)::INT AS position,
       nullif(regexp_replace(unnest(fields), '^"(.*)"$', '\1'), '') AS value
FROM (
    SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS fields
    FROM {{ delivered_lines with deliveries = claim_files }}
)
