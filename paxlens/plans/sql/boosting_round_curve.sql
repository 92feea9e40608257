WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs),
$margins,
staged AS (
    SELECT DISTINCT vector, tree_no,
        sum(leaf_value) OVER (PARTITION BY vector ORDER BY tree_no) AS margin
    FROM reached
),
outcomes AS (
    SELECT {'split': split, 'tree_no': tree_no} AS g, satisfied, staged.margin
    FROM scored JOIN staged USING (vector)
),
$metrics
SELECT g.split, g.tree_no, accuracy, auc FROM metrics
