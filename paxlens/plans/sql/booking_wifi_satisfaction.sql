WITH $views,
rates AS (
    SELECT online_booking_ease, wifi_service, count(*) AS n, avg(satisfied) AS mean_satisfied,
        stddev_samp(satisfied) / sqrt(n) AS sem
    FROM train
    WHERE online_booking_ease IS NOT NULL AND wifi_service IS NOT NULL
    GROUP BY online_booking_ease, wifi_service
)
-- The nudge makes exact halves round up.
SELECT *, printf('%.2f' || chr(10) || '(%.3f)', mean_satisfied + 1e-12, sem + 1e-12) AS label
FROM rates
