-- Latest versions with the number of records behind each.
SELECT *
FROM {{ current_claims }}
JOIN (SELECT claim_id, count(*) AS records FROM claims_bronze GROUP BY claim_id) USING (claim_id)
