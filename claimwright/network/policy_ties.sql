-- Who has held or claimed on which policy.
SELECT * FROM (
    SELECT customer_id, policy_id FROM claims_bronze
    UNION
    SELECT customer_id, policy_id FROM policy_raw
)
WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
