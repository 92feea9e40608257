WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
varied AS (SELECT unnest(['wifi_service', 'is_personal_travel']) AS feature, 20 AS resolution),
$grids,
points AS (
    SELECT model_version, weight, wifi.point::INT AS wifi_point, travel.point::INT AS travel_point,
        [x[1], travel.grid_value, x[3], wifi.grid_value] || x[5:] AS x
    FROM cells
    JOIN grids AS wifi ON wifi.feature = 'wifi_service'
    JOIN grids AS travel ON travel.feature = 'is_personal_travel'
),
$margins
SELECT wifi_point, travel_point, x[4] AS wifi_service, x[2] AS is_personal_travel,
    sum(weight * probability) / sum(weight) AS mean_probability
FROM scored
GROUP BY ALL
