-- The newest record per customer and day, valid or not.
SELECT * EXCLUDE (place, is_valid, error_reason),
       TIMESTAMPTZ '2025-12-31 23:50:00+00' AS ingestion_time, is_valid, error_reason
FROM {{ checked_claim_rows }}
QUALIFY place = min(place) OVER (PARTITION BY customer_id, claim_date)
