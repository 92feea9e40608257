WITH $views,
-- 360360 is divisible by every count from 1 to 14, so the scaled means are whole numbers.
means AS (
    SELECT satisfied, list_sum(ratings) * 360360 // list_count(ratings) AS mean
    FROM (SELECT satisfied, [$ratings] AS ratings FROM train)
    WHERE list_count(ratings) > 0
),
bins AS (
    SELECT unnest(range(20))::INT AS bin, lowest - pad AS low, highest - lowest + 2 * pad AS span
    FROM (
        SELECT min(mean) AS lowest, max(mean) AS highest, if(lowest = highest, 180180, 0) AS pad
        FROM means
    )
)
SELECT bin, (low + bin * span / 20) / 360360 AS bin_low,
    (low + (bin + 1) * span / 20) / 360360 AS bin_high, count(satisfied) AS n,
    count(*) FILTER (satisfied = 1) AS n_satisfied, count(*) FILTER (satisfied = 0) AS n_unsatisfied
FROM bins LEFT JOIN means
    ON 20 * (mean - low) >= bin * span AND (20 * (mean - low) < (bin + 1) * span OR bin = 19)
GROUP BY bin, low, span
