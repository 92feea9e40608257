WITH $feed_views,
long AS (
    FROM compact
    UNPIVOT (value FOR name IN (wifi_service, online_boarding, cabin_rating, service_rating))
),
$standardized
SELECT received_at::DATE AS received_day, name AS feature, count(*) AS n, avg(value) AS day_mean,
    avg(z) AS shift
FROM standardized
WHERE split = 'feed'
GROUP BY ALL
