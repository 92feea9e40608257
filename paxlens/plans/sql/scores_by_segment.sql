WITH RECURSIVE $views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (FROM inputs WHERE split = 'test'),
$margins,
outcomes AS (
    SELECT [is_personal_travel, is_business_class] AS g, satisfied, margin, probability FROM scored
),
$metrics
SELECT g[1] AS is_personal_travel, g[2] AS is_business_class, support AS n,
    p / support AS satisfied_share, mean_probability, accuracy, auc
FROM metrics
JOIN (SELECT g, avg(probability) AS mean_probability FROM outcomes GROUP BY g) USING (g)
