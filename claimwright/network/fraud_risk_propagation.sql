-- Ten simultaneous updates of every node's score.
WITH RECURSIVE arcs AS (SELECT * FROM {{ visit_arcs }}),
suspects AS (
    SELECT customer_id FROM {{ current_claims }} JOIN {{ claim_verdicts }} USING (claim_id)
    WHERE is_fraud AND customer_id IS NOT NULL
), nodes AS (
    SELECT node_type, node_id, degree,
           if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0) AS base
    FROM (
        SELECT node_type, node_id, count(*) AS degree,
               node_type = 'customer' AND node_id IN (SELECT * FROM suspects) AS is_source
        FROM arcs GROUP BY node_type, node_id
    )
), scores AS (
    SELECT 0 AS step, node_type, node_id, degree, base AS score FROM nodes
    UNION ALL
    SELECT s.step + 1, n.node_type, n.node_id, n.degree,
           0.15 * n.base + 0.85 * sum(s.score / s.degree)
    FROM scores s
    JOIN arcs a USING (node_type, node_id)
    JOIN nodes n ON n.node_type = a.other_type AND n.node_id = a.other_id
    WHERE s.step < 10
    GROUP BY s.step, n.node_type, n.node_id, n.degree, n.base
)
SELECT node_type, node_id, score FROM scores WHERE step = 10
