-- Rows, keys and amounts of the eight named tables, given the policies, refined and enriched rows.
WITH policies AS {{ policy_silver_refresh }},
refined AS {{ claims_silver_stream }},
enriched AS {{ claims_policy_merge }}
SELECT 'policy_silver' AS table_name, count(*) AS row_count,
       count(DISTINCT policy_id) AS key_count, sum(sum_insured) AS total_amount
FROM policies WHERE policy_status = 'active'
UNION ALL
SELECT 'policy_inactive', count(*), count(DISTINCT policy_id), sum(sum_insured)
FROM policies WHERE policy_status = 'inactive'
UNION ALL
SELECT 'claims_silver', count(*), count(DISTINCT claim_id), sum(claim_amount)
FROM refined WHERE is_valid
UNION ALL
SELECT 'claims_rejects', count(*), count(DISTINCT claim_id), sum(claim_amount)
FROM refined WHERE NOT is_valid
UNION ALL
SELECT unnest(['claims_policy_silver', 'claims_gold', 'claims_gold_temp']),
       count(*), count(DISTINCT claim_id), sum(claim_amount)
FROM enriched
UNION ALL
SELECT 'claims_kpi_gold', count(*), count(claim_date), sum(amount)
FROM (SELECT claim_date, sum(claim_amount) AS amount FROM enriched GROUP BY claim_date)
