WITH RECURSIVE $views,
chosen AS (SELECT unnest(['v1.1', 'v3.0']) AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'train' AND flight_distance IS NOT NULL),
$margins,
outcomes AS (
    SELECT {'route': flight_distance, 'model': model_version} AS g, satisfied, margin FROM scored
),
$metrics,
routes AS (
    SELECT flight_distance, count(*) AS n, count(*) FILTER (votes = 1) AS n_disagree
    FROM (SELECT flight_distance, id, sum(prediction) AS votes FROM scored GROUP BY ALL)
    GROUP BY flight_distance
)
SELECT routes.*, baseline.auc AS auc_baseline, final.auc AS auc_final
FROM routes
JOIN metrics AS baseline ON baseline.g.route = flight_distance AND baseline.g.model = 'v1.1'
JOIN metrics AS final ON final.g.route = flight_distance AND final.g.model = 'v3.0'
