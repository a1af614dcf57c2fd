-- Current policies with their status on the report date.
SELECT *, if(policy_end_date >= DATE '2025-12-31', 'active', 'inactive') AS policy_status
FROM {{ current_policies }}
