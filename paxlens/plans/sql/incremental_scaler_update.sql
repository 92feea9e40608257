WITH $feed_views,
months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM deliveries),
long AS (
    FROM compact UNPIVOT INCLUDE NULLS (value FOR feature IN (
        arrival_delay, wifi_service, online_boarding, cabin_rating, service_rating
    ))
)
SELECT month_start, feature, count(value) AS n, avg(value) AS running_mean,
    stddev_pop(value) AS running_std
FROM months JOIN long ON split = 'train' OR received_at < month_start + INTERVAL 1 MONTH
GROUP BY month_start, feature
