WITH $views
SELECT split, least(departure_delay_in_minutes // 10, 99) * 10 AS departure_low,
    least(floor(arrival_delay_in_minutes / 10), 99)::BIGINT * 10 AS arrival_low, count(*) AS n
FROM raw
WHERE departure_delay_in_minutes BETWEEN 0 AND 1000 AND arrival_delay_in_minutes BETWEEN 0 AND 1000
GROUP BY ALL
