WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'test'),
$margins,
outcomes AS (SELECT model_version AS g, satisfied, margin FROM scored),
$metrics
SELECT g AS model_version, accuracy, weighted_precision, weighted_recall, weighted_f1, auc, support
FROM metrics
