-- Each delivery against the first of its path and the first with its text.
WITH firsts AS (
    SELECT *, min(file_id) OVER (PARTITION BY file_text) AS original_id
    FROM (SELECT * FROM claim_files QUALIFY file_id = min(file_id) OVER (PARTITION BY file_path))
)
SELECT d.file_id, d.file_path,
       CASE WHEN d.file_id <> f.file_id
            THEN if(d.file_text = f.file_text, 'repeated_path', 'overwritten_path')
            ELSE if(d.file_id <> f.original_id, 'repeated_text', 'new') END AS status,
       CASE WHEN status LIKE '%path' THEN f.file_id
            WHEN status = 'repeated_text' THEN f.original_id END AS original_file_id
FROM claim_files d JOIN firsts f USING (file_path)
