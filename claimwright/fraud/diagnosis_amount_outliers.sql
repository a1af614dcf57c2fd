-- Claims beyond the far fence of their treatment's sorted amounts.
WITH claims AS (SELECT * FROM {{ current_claims }} WHERE claim_amount > 0),
norms AS (
    SELECT diagnosis_code, claim_type, count(*) AS peers,
           list_sort(list(claim_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(claim_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM claims GROUP BY diagnosis_code, claim_type
)
SELECT claim_id, diagnosis_code, claim_type, claim_amount, peers, q1, q3
FROM claims JOIN norms USING (diagnosis_code, claim_type)
WHERE peers >= 20 AND claim_amount - (q3 + 3 * (q3 - q1)) > 0.005
