-- Bronze rows with every rule they fail.
SELECT *,
       concat_ws('; ',
           CASE WHEN claim_amount <= 0 THEN 'Invalid claim amount' END,
           CASE WHEN coalesce(trim(policy_id, ' '), '') = '' THEN 'Missing policy_id' END,
           CASE WHEN coalesce(trim(claim_id, ' '), '') = '' THEN 'Missing claim_id' END,
           CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'Missing customer_id' END,
           CASE WHEN claim_amount IS NULL THEN 'Missing claim_amount' END,
           CASE WHEN claim_date IS NULL THEN 'Missing claim_date' END,
           CASE WHEN created_timestamp IS NULL THEN 'Missing created_timestamp' END
       ) AS error_reasons
FROM claims_bronze
WHERE error_reasons <> ''
