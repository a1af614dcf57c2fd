-- The loads that changed a policy's terms.
WITH changes AS (
    SELECT *
    FROM (
        SELECT *, (customer_id, policy_start_date, policy_end_date, sum_insured) AS terms
        FROM {{ policy_loads }}
    )
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY policy_id ORDER BY ingestion_date)
)
SELECT policy_id, (row_number() OVER w)::INT AS version, customer_id, policy_start_date,
       policy_end_date, sum_insured, ingestion_date AS valid_from,
       lead(ingestion_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY policy_id ORDER BY ingestion_date)
