-- Every ordered pair of customers with a policy in common, a customer and themselves included.
WITH ties AS (SELECT * FROM {{ policy_ties }})
SELECT DISTINCT a.customer_id, b.customer_id AS other_id FROM ties a JOIN ties b USING (policy_id)
