WITH $views,
long AS (FROM train UNPIVOT INCLUDE NULLS (margin FOR g IN ($numeric))),
outcomes AS (SELECT g, satisfied, margin FROM long WHERE margin IS NOT NULL),
$metrics
SELECT g AS feature, coalesce(support, 0) AS n, auc,
    row_number() OVER (ORDER BY round(abs(auc - 0.5), 12) DESC NULLS LAST, g)::INT AS place
FROM (SELECT DISTINCT g FROM long) LEFT JOIN metrics USING (g)
