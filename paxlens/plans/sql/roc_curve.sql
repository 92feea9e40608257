WITH RECURSIVE $views,
chosen AS (SELECT 'v1.1' AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'test'),
$margins,
steps AS (SELECT margin, sum(satisfied) AS p, sum(1 - satisfied) AS n FROM scored GROUP BY margin),
curve AS (
    SELECT sum(n) OVER falling AS fp, sum(p) OVER falling AS tp, margin AS threshold
    FROM steps
    WINDOW falling AS (ORDER BY margin DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([p, n]) OVER falling IS DISTINCT FROM [p, n]
    UNION ALL
    SELECT 0, 0, NULL
)
SELECT fp::BIGINT AS false_positives, tp::BIGINT AS true_positives, threshold,
    fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM curve
