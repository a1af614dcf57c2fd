-- Partnerships with a weak end are dropped until a step drops none.
WITH RECURSIVE peeled AS (
    SELECT *, false AS is_stable FROM {{ visit_arcs }} WHERE claims >= 2
    UNION ALL
    SELECT node_type, node_id, other_type, other_id, claims, bool_and(is_kept) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY node_type, node_id) >= 3
                  AND count(*) OVER (PARTITION BY other_type, other_id) >= 3 AS is_kept
        FROM peeled WHERE NOT is_stable
    )
    QUALIFY is_kept
)
SELECT node_type, node_id, count(*) AS partners, sum(claims)::BIGINT AS claims
FROM peeled
WHERE is_stable
GROUP BY node_type, node_id
