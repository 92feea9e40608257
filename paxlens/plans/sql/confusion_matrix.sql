WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs),
$margins,
outcomes AS (SELECT split AS g, satisfied, margin FROM scored),
$metrics
SELECT split, satisfied, prediction, n, 100 * n / support AS percent
FROM (
    SELECT g AS split, support, unnest([0, 0, 1, 1])::BIGINT AS satisfied,
        unnest([0, 1, 0, 1])::BIGINT AS prediction, unnest([tn, fp, fn, tp]) AS n
    FROM metrics
)
