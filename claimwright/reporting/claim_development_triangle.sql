-- Amounts by month of treatment and months until first reported.
WITH cells AS (
    SELECT date_trunc('month', claim_date)::DATE AS claim_month,
           greatest(date_diff('month', claim_month, timezone('UTC', reported_at)::DATE), 0)::INT
               AS lag_months,
           count(*) AS claims, sum(claim_amount) AS claim_amount
    FROM {{ current_claims }}
    JOIN (SELECT claim_id, min(landed_at) AS reported_at FROM claims_bronze GROUP BY claim_id)
         USING (claim_id)
    WHERE claim_amount > 0 AND claim_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(claim_amount) OVER (PARTITION BY claim_month ORDER BY lag_months) AS cumulative_amount,
       cumulative_amount / sum(claim_amount) OVER (PARTITION BY claim_month) AS reported_share
FROM cells
