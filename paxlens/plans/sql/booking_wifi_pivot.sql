WITH $views
SELECT online_booking_ease,
    nullif(count(*) FILTER (wifi_service = 0), 0) AS n_wifi_0,
    nullif(count(*) FILTER (wifi_service = 1), 0) AS n_wifi_1,
    nullif(count(*) FILTER (wifi_service = 2), 0) AS n_wifi_2,
    nullif(count(*) FILTER (wifi_service = 3), 0) AS n_wifi_3,
    nullif(count(*) FILTER (wifi_service = 4), 0) AS n_wifi_4,
    nullif(count(*) FILTER (wifi_service = 5), 0) AS n_wifi_5,
    avg(satisfied) FILTER (wifi_service = 0) AS mean_wifi_0,
    avg(satisfied) FILTER (wifi_service = 1) AS mean_wifi_1,
    avg(satisfied) FILTER (wifi_service = 2) AS mean_wifi_2,
    avg(satisfied) FILTER (wifi_service = 3) AS mean_wifi_3,
    avg(satisfied) FILTER (wifi_service = 4) AS mean_wifi_4,
    avg(satisfied) FILTER (wifi_service = 5) AS mean_wifi_5
FROM train
WHERE online_booking_ease IS NOT NULL AND wifi_service BETWEEN 0 AND 5
GROUP BY online_booking_ease
