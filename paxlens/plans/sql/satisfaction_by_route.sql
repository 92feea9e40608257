WITH $views
SELECT flight_distance, count(*) AS n, avg(satisfied) AS mean_satisfied,
    stddev_samp(satisfied) / sqrt(n) AS sem, median(arrival_delay) AS median_arrival_delay
FROM train
WHERE flight_distance IS NOT NULL
GROUP BY flight_distance
