WITH RECURSIVE $views,
chosen AS (SELECT 'v1.0' AS model_version),
$inputs,
points AS (FROM inputs),
$margins,
outcomes AS (SELECT split AS g, satisfied, margin FROM scored),
$metrics
SELECT g AS split, p AS n_positive, n AS n_negative, n_margins, auc FROM metrics
