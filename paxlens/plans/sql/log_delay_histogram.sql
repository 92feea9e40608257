WITH $views,
bins AS (
    SELECT i::INT AS bin, if(i < 10, i, pow(1600, (i + 6) / 49)) AS bin_low,
        if(i < 9, i + 1, pow(1600, (i + 7) / 49)) AS bin_high
    FROM range(43) AS r(i)
)
SELECT bin, bin_low, bin_high, $shares
FROM bins LEFT JOIN train
    ON arrival_delay >= bin_low AND arrival_delay < if(bin = 42, 1601, bin_high)
GROUP BY bin, bin_low, bin_high
