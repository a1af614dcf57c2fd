-- The latest usable version of each policy.
SELECT *
FROM {{ usable_policy_rows }}
QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY ingestion_date DESC, customer_id DESC, policy_start_date DESC, policy_end_date DESC,
             sum_insured DESC, source_file DESC
) = 1
