-- The raw policy table after the day's load.
SELECT * FROM policy_raw UNION ALL SELECT * FROM {{ policy_bronze_load }}
