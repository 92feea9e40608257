WITH $views,
bins AS (
    SELECT split, unnest(range(0, 195, 5)) AS bin_low FROM (VALUES ('train'), ('test')) AS s(split)
)
SELECT split, bin_low, bin_low + 5 AS bin_high, (
    SELECT count(*) FROM raw
    WHERE raw.split = bins.split AND arrival_delay_in_minutes IS NULL
        AND departure_delay_in_minutes BETWEEN bin_low AND if(bin_low = 190, 195, bin_low + 4)
) AS n
FROM bins
