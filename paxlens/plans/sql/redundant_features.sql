WITH $views,
long AS (SELECT id, satisfied, feature, value FROM train UNPIVOT (value FOR feature IN ($numeric))),
targets AS (
    SELECT feature, coalesce(nullif(corr(value, satisfied), 'NaN'::DOUBLE), 0) AS target
    FROM long GROUP BY feature
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
        corr(a.value, b.value) AS correlation
    FROM long AS a JOIN long AS b ON a.id = b.id AND a.feature < b.feature
    GROUP BY ALL
)
SELECT pairs.*, a.target AS target_a, b.target AS target_b,
    if(abs(a.target) < abs(b.target), feature_a, feature_b) AS weaker
FROM pairs JOIN targets AS a ON a.feature = feature_a JOIN targets AS b ON b.feature = feature_b
WHERE isfinite(correlation) AND abs(correlation) >= 0.5
