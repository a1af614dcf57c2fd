-- Lines that are no JSON object, and members that have text but no value.
SELECT DISTINCT file_id, line_no, if(is_object, member, 'not_json') AS problem, line AS raw_line
FROM {{ typed_values with texts = policy_member_texts }}
WHERE NOT is_object
   OR value IS NOT NULL AND member LIKE '%date' AND as_date IS NULL
   OR value IS NOT NULL AND member = 'sum_insured' AND as_number IS NULL
