-- Current policies, compared with those of the previous close.
SELECT n.*,
       CASE WHEN o.policy_id IS NULL THEN 'new'
            WHEN o.policy_status = 'active' AND n.policy_status = 'inactive' THEN 'expired'
            WHEN o.policy_status = 'inactive' AND n.policy_status = 'active' THEN 'reinstated'
            WHEN o.customer_id <> n.customer_id OR o.policy_start_date <> n.policy_start_date
              OR o.policy_end_date <> n.policy_end_date OR o.sum_insured <> n.sum_insured
            THEN 'amended'
            ELSE 'unchanged' END AS change_kind
FROM {{ policy_silver_refresh }} n LEFT JOIN {{ policies_at_close }} o ON o.policy_id = n.policy_id
