-- The non-blank lines of a table of delivered files.
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first,
       arg_min(line, line_no) OVER (PARTITION BY file_id) AS header
FROM (
    SELECT file_id, file_path, landed_at, is_first_delivery,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (
        SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines,
               file_id = min(file_id) OVER (PARTITION BY file_path) AS is_first_delivery
        FROM {{ deliveries }}
    )
)
WHERE trim(line, ' ') <> ''
