WITH $views,
long AS (
    FROM (
        SELECT *, ntile(5) OVER (PARTITION BY satisfied ORDER BY id) - 1 AS own_fold
        FROM compact WHERE split = 'train'
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        arrival_delay, wifi_service, online_boarding, cabin_rating, service_rating
    ))
)
SELECT fold, feature,
    count(value) FILTER (own_fold <> fold) AS n_fit,
    avg(value) FILTER (own_fold <> fold) AS fit_mean,
    stddev_pop(value) FILTER (own_fold <> fold) AS fit_std,
    (avg(value) FILTER (own_fold = fold) - fit_mean) / if(fit_std = 0, 1, fit_std) AS held_out_mean
FROM (SELECT feature, value, own_fold, unnest([0, 1, 2, 3, 4]) AS fold FROM long)
GROUP BY fold, feature
