-- The narrowest type that fits all values under each header field.
WITH fields AS (SELECT * FROM {{ typed_values with texts = claim_field_texts }})
SELECT h.file_id, h.position, h.value AS column_name, count(v.value) AS value_count,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v.bare, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN count(v.as_number) = value_count THEN 'double'
            WHEN count(v.as_date) = value_count THEN 'date'
            WHEN count(v.as_timestamp) = value_count THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM fields h
LEFT JOIN (SELECT * FROM fields WHERE NOT is_first) v USING (file_id, position)
WHERE h.is_first
GROUP BY h.file_id, h.position, h.value
