-- Each claim's latest decided review.
SELECT claim_id, first(is_fraud ORDER BY reviewed_at DESC, review_id DESC) AS is_fraud
FROM claim_reviews
WHERE is_fraud IS NOT NULL
GROUP BY claim_id
