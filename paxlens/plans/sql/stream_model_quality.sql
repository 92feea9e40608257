WITH RECURSIVE $feed_views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'feed' AND is_labelled),
$margins
SELECT date_trunc('week', coalesce(submitted_at, received_at))::DATE AS week_start,
    count(*) FILTER (satisfied = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (satisfied = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (satisfied = 0 AND prediction = 0) AS true_negatives,
    count(*) FILTER (satisfied = 1 AND prediction = 0) AS false_negatives,
    avg((satisfied = prediction)::INT) AS accuracy
FROM scored
GROUP BY ALL
