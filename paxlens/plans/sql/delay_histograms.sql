WITH $views,
delays AS (
    SELECT *, greatest(10, (max(value) OVER (PARTITION BY feature) + 9) // 10 * 10) AS top
    FROM train UNPIVOT (value FOR feature IN (departure_delay, arrival_delay))
    WHERE value >= 0
)
SELECT feature, if(value = top, top - 10, value // 10 * 10) AS bin_low, bin_low + 10 AS bin_high,
    $shares
FROM delays
GROUP BY feature, bin_low
