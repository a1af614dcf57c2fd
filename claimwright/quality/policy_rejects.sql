-- Unusable raw policy rows with their first fault.
SELECT *,
       CASE WHEN policy_id IS NULL THEN 'Missing policy_id'
            WHEN customer_id IS NULL THEN 'Missing customer_id'
            WHEN sum_insured IS NULL OR sum_insured <= 0 THEN 'Invalid sum_insured'
            WHEN policy_start_date IS NULL THEN 'Missing policy_start_date'
            WHEN policy_end_date IS NULL THEN 'Missing policy_end_date' END AS error_reason,
       coalesce(policy_id IN (SELECT policy_id FROM {{ usable_policy_rows }}), false)
           AS has_valid_version
FROM policy_raw
WHERE error_reason IS NOT NULL
