-- Every gold row under every pair of thresholds.
WITH judged AS (
    SELECT *, coalesce(claim_amount > amount_factor * avg_claim_amount, false)
              OR claim_count_30d > count_limit OR claim_within_policy = 'NO' AS is_hit
    FROM (SELECT *, unnest([2, 3, 5, 8]) AS count_limit FROM unnest([2, 3, 4, 5]) f(amount_factor))
    LEFT JOIN {{ claims_gold_scoring }} ON true
    LEFT JOIN {{ claim_verdicts }} USING (claim_id)
)
SELECT amount_factor, count_limit, count(*) FILTER (is_hit) AS flagged,
       count(*) FILTER (is_hit AND is_fraud) AS true_positives,
       count(*) FILTER (is_hit AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT is_hit AND is_fraud) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM judged
GROUP BY amount_factor, count_limit
