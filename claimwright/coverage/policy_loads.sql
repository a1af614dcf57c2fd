-- One usable row per policy and load.
SELECT *
FROM {{ usable_policy_rows }}
QUALIFY row_number() OVER (
    PARTITION BY policy_id, ingestion_date
    ORDER BY customer_id DESC, policy_start_date DESC, policy_end_date DESC, sum_insured DESC
) = 1
