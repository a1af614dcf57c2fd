-- Distinct submissions joined to the reviews of the next 720 hours.
SELECT review_id, created_timestamp, claim_id, reviewed_at, is_fraud,
       (epoch_us(reviewed_at) - epoch_us(created_timestamp)) / 3600e6 AS hours_to_review
FROM (SELECT DISTINCT claim_id, created_timestamp FROM claims_bronze)
JOIN claim_reviews USING (claim_id)
WHERE hours_to_review BETWEEN 0 AND 720
