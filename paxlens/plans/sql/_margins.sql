-- Walks each distinct vector of `points` down each tree.
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS vector, * FROM (SELECT DISTINCT model_version, x FROM points)
),
walk(vector, tree_id, node) AS (
    SELECT vector, tree_id, 0 FROM vectors JOIN model_trees USING (model_version)
    UNION ALL
    SELECT vector, tree_id, if(coalesce(x[input] <= threshold, null_left), left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (vector)
    WHERE feature IS NOT NULL
),
reached AS (
    SELECT vector, tree_no, leaf_value FROM walk JOIN nodes USING (tree_id, node)
    WHERE feature IS NULL
),
scored AS (
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::BIGINT AS prediction
    FROM points
    JOIN vectors USING (model_version, x)
    JOIN (SELECT vector, sum(leaf_value) AS margin FROM reached GROUP BY vector) USING (vector)
)
