-- Statistics of each claim column per month of arrival.
WITH texts AS (
    SELECT date_trunc('month', timezone('UTC', landed_at))::DATE AS landed_month,
           claim_id, policy_id, customer_id, claim_type, hospital_id, diagnosis_code,
           if(claim_amount = 0, 0, claim_amount)::VARCHAR AS claim_amount,
           claim_date::VARCHAR AS claim_date,
           epoch_us(created_timestamp)::VARCHAR AS created_timestamp
    FROM claims_bronze
), cells AS (
    SELECT *, column_name NOT IN ('claim_amount', 'claim_date', 'created_timestamp') AS is_text
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (landed_month))))
)
SELECT landed_month, column_name, count(*) AS records, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN is_text THEN count(*) FILTER (value <> trim(value, ' ')) END AS padded_values,
       CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM cells
GROUP BY landed_month, column_name, is_text
