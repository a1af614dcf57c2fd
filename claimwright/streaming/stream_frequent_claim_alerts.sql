-- Distinct claims in the thirty days up to each of a customer's claim dates.
WITH dated AS (
    SELECT DISTINCT customer_id, claim_id, claim_date
    FROM {{ checked_claim_rows }} WHERE is_valid AND claim_id IS NOT NULL
), counts AS (
    SELECT d.customer_id, d.claim_date, count(DISTINCT o.claim_id) AS claims
    FROM (SELECT DISTINCT customer_id, claim_date FROM dated) d
    JOIN dated o ON o.customer_id = d.customer_id
                AND o.claim_date BETWEEN d.claim_date - 30 AND d.claim_date
    GROUP BY ALL
)
SELECT customer_id, min(claim_date) AS first_alert_date, count(*) AS alert_days,
       max(claims) AS peak_claims
FROM counts
WHERE claims > 3
GROUP BY customer_id
