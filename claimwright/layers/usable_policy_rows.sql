-- Raw policy rows that are complete and insure a positive sum.
SELECT * FROM {{ policy_raw }} WHERE COLUMNS(*) IS NOT NULL AND sum_insured > 0
