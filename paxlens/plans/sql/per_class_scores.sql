WITH RECURSIVE $views,
chosen AS (SELECT 'v1.1' AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'test'),
$margins,
outcomes AS (SELECT split AS g, satisfied, margin FROM scored),
$metrics
SELECT unnest(['0', '1', 'macro avg', 'weighted avg']) AS line,
    unnest([precision_0, precision_1, (precision_0 + precision_1) / 2, weighted_precision])
        AS precision_score,
    unnest([recall_0, recall_1, (recall_0 + recall_1) / 2, weighted_recall]) AS recall_score,
    unnest([f1_0, f1_1, (f1_0 + f1_1) / 2, weighted_f1]) AS f1_score,
    unnest([n, p, n + p, n + p]) AS support
FROM metrics
