-- The policy tables at the previous close.
SELECT *, if(policy_end_date >= DATE '2025-11-30', 'active', 'inactive') AS policy_status
FROM {{ current_policies with policy_raw = policy_rows_at_close }}
