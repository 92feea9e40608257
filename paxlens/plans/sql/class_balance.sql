WITH $views
SELECT split, satisfied, count(*) AS n, n / sum(n) OVER (PARTITION BY split) AS share,
    row_number() OVER (PARTITION BY split ORDER BY n DESC, satisfied)::INT AS place
FROM cleaned
GROUP BY split, satisfied
