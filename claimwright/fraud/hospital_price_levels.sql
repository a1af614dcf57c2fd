-- Each hospital's log amounts against the mean and variance of their treatments.
WITH compared AS (
    SELECT hospital_id,
           ln(claim_amount) - avg(ln(claim_amount)) OVER treatment AS excess,
           var_pop(ln(claim_amount)) OVER treatment AS variance
    FROM {{ current_claims }}
    WHERE claim_amount > 0 AND diagnosis_code IS NOT NULL AND claim_type IS NOT NULL
    WINDOW treatment AS (PARTITION BY diagnosis_code, claim_type)
    QUALIFY count(*) OVER treatment >= 20 AND variance > 1e-12
)
SELECT hospital_id, count(*) AS claims, exp(avg(excess)) AS price_level,
       sum(excess) / sqrt(sum(variance)) AS z_score, z_score > 3 AS is_overbilling
FROM compared
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id
