-- The policy tables after the day's load.
SELECT * FROM {{ policy_silver_refresh with policy_raw = policy_rows_after_load }}
