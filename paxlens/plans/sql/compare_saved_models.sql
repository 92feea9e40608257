WITH RECURSIVE $views,
chosen AS (SELECT unnest(['v1.0', 'v1.1', 'v2.0', 'v2.1', 'v3.0']) AS model_version),
$inputs,
points AS (FROM inputs),
$margins,
outcomes AS (SELECT [model_version, split] AS g, satisfied, margin FROM scored),
$metrics
SELECT g[1] AS model_version, g[2] AS split,
    accuracy, weighted_precision, weighted_recall, weighted_f1, auc, support
FROM metrics
