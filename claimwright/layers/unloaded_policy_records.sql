-- One typed row per line of the policy files whose path the raw table lacks.
SELECT max(value) FILTER (member = 'policy_id') AS policy_id,
       max(value) FILTER (member = 'customer_id') AS customer_id,
       max(as_date) FILTER (member = 'policy_start_date') AS policy_start_date,
       max(as_date) FILTER (member = 'policy_end_date') AS policy_end_date,
       max(as_number) FILTER (member = 'sum_insured') AS sum_insured,
       file_path
FROM {{ typed_values with texts = policy_member_texts }}
WHERE is_first_delivery AND file_path NOT IN (SELECT source_file FROM policy_raw)
GROUP BY file_path, line_no
