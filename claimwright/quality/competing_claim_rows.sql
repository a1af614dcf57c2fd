-- Bronze rows with whether they survive deduplication and the claim id of the row that does.
SELECT *, row_number() OVER rivals = 1 AS survives, first_value(claim_id) OVER rivals AS survivor_id
FROM {{ checked_claim_rows }}
WINDOW rivals AS (PARTITION BY source_file, customer_id, claim_date ORDER BY place)
