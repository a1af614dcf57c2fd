-- Gold at the previous close.
SELECT *
FROM {{ claims_gold_scoring with claims_bronze = claim_rows_at_close,
                                 policy_silver_refresh = policies_at_close }}
