WITH $views,
long AS (
    FROM compact UNPIVOT INCLUDE NULLS (
        value FOR name IN (arrival_delay, wifi_service, online_boarding, cabin_rating, service_rating)
    )
),
$standardized
SELECT split, id,
    max(z) FILTER (name = 'arrival_delay') AS arrival_delay,
    max(z) FILTER (name = 'wifi_service') AS wifi_service,
    max(z) FILTER (name = 'online_boarding') AS online_boarding,
    max(z) FILTER (name = 'cabin_rating') AS cabin_rating,
    max(z) FILTER (name = 'service_rating') AS service_rating
FROM standardized
GROUP BY split, id
