-- Each claim's row from the last quarter that delivered it, and one id-less row per quarter.
WITH loads AS (
    SELECT * EXCLUDE (place),
           date_trunc('quarter', timezone('UTC', landed_at))::DATE AS load_quarter
    FROM {{ ranked_claim_rows }}
    QUALIFY place = min(place) OVER (PARTITION BY claim_id, load_quarter)
)
SELECT * FROM loads
QUALIFY claim_id IS NULL OR load_quarter = max(load_quarter) OVER (PARTITION BY claim_id)
