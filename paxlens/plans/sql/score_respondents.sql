WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs),
$margins
SELECT split, id, margin, probability, prediction FROM scored
