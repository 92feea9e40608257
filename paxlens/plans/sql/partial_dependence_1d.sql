WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
varied AS (SELECT feature, 100 AS resolution FROM input_names WHERE input <= 7),
$grids,
points AS (
    SELECT model_version, feature, point, grid_value, weight,
        x[: input - 1] || [grid_value] || x[input + 1 :] AS x
    FROM cells JOIN grids ON input <= len(x)
),
$margins
SELECT feature, point::INT AS point, grid_value,
    sum(weight * probability) / sum(weight) AS mean_probability
FROM scored
GROUP BY ALL
