-- The chain ladder over all months, with what was reported by the end of 2025.
WITH cells AS (
    SELECT *, date_diff('month', claim_month, DATE '2025-12-01')::INT AS age_months,
           claim_month >= min(claim_month + to_months(lag_months)) OVER () AS shapes_factors
    FROM {{ claim_development_triangle }}
    WHERE lag_months <= age_months
), growth AS (
    SELECT lag,
           1 + coalesce(sum(claim_amount) FILTER (lag_months = lag)
                        / sum(claim_amount) FILTER (lag_months < lag), 0) AS factor
    FROM cells JOIN range(1, age_months + 1) lags(lag) ON shapes_factors
    GROUP BY lag
), months AS (
    SELECT DATE '2025-12-31' AS valued_on, claim_month, age_months, shapes_factors,
           sum(claim_amount) AS reported_amount
    FROM cells
    GROUP BY claim_month, age_months, shapes_factors
), projected AS (
    SELECT *,
           coalesce((SELECT product(factor) FROM growth WHERE lag > age_months), 1)
               AS development_factor
    FROM months
)
SELECT *,
       reported_amount * development_factor AS ultimate_amount,
       reported_amount * (development_factor - 1) AS reserve
FROM projected
