WITH $views,
layout AS (SELECT column_name AS name, row_number() OVER () AS number FROM (DESCRIBE FROM train)),
entries AS MATERIALIZED (
    SELECT *, name IN ('gender', 'is_loyal_customer', 'is_personal_travel', 'class') AS is_nominal
    FROM (SELECT id AS respondent, COLUMNS(*)::VARCHAR FROM train)
        UNPIVOT INCLUDE NULLS (level FOR name IN (COLUMNS(* EXCLUDE respondent)))
    JOIN layout USING (name)
),
nominal AS (SELECT respondent, number, level FROM entries WHERE is_nominal),
numbers AS (
    SELECT respondent, number, coalesce(level::DOUBLE, 0) AS value FROM entries WHERE NOT is_nominal
),
level_means AS (
    SELECT a.number AS a, b.number AS b, count(*) AS n, avg(value) AS mean
    FROM nominal AS a JOIN numbers AS b USING (respondent) GROUP BY a.number, b.number, level
),
margins AS (SELECT number, level, count(*) AS n FROM nominal GROUP BY ALL),
contingency AS (
    SELECT a.number AS a, b.number AS b, a.level AS level_a, b.level AS level_b, count(*) AS n
    FROM nominal AS a JOIN nominal AS b USING (respondent) GROUP BY ALL
),
chi_squares AS (
    SELECT a, b, size, sum(pow(observed - expected, 2) / expected) AS chi2,
        count(DISTINCT [level_a]) AS r, count(DISTINCT [level_b]) AS k
    FROM (
        SELECT x.number AS a, y.number AS b, x.level AS level_a, y.level AS level_b,
            coalesce(c.n, 0) AS observed, (SELECT count(*) FROM train) AS size,
            x.n * y.n / (SELECT count(*) FROM train) AS expected
        FROM margins AS x JOIN margins AS y ON x.number > y.number
        LEFT JOIN contingency AS c ON c.a = x.number AND c.b = y.number
            AND c.level_a IS NOT DISTINCT FROM x.level AND c.level_b IS NOT DISTINCT FROM y.level
    )
    GROUP BY a, b, size
),
measured(a, b, measure, association) AS (
    SELECT x.number, y.number, 'pearson', corr(x.value, y.value)
    FROM numbers AS x JOIN numbers AS y USING (respondent)
    WHERE x.number > y.number GROUP BY ALL
    UNION ALL
    SELECT a, b, 'correlation_ratio', sqrt(sum(n * pow(mean - overall, 2)) / nullif(squares, 0))
    FROM level_means JOIN (
        SELECT number AS b, avg(value) AS overall, var_pop(value) * count(*) AS squares
        FROM numbers GROUP BY number
    ) USING (b)
    GROUP BY a, b, squares
    UNION ALL
    SELECT a, b, 'cramers_v', sqrt(
        greatest(0, chi2 / size - (r - 1) * (k - 1) / nullif(size - 1, 0)) / nullif(least(
            r - pow(r - 1, 2) / nullif(size - 1, 0), k - pow(k - 1, 2) / nullif(size - 1, 0)
        ) - 1, 0)
    )
    FROM chi_squares
)
SELECT later.name AS column_a, earlier.name AS column_b, measure,
    if(isfinite(association), association, 0) AS association
FROM measured
JOIN layout AS later ON later.number = greatest(a, b)
JOIN layout AS earlier ON earlier.number = least(a, b)
