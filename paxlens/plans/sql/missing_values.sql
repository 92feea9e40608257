WITH $views
SELECT split, column_name, count(*) - count(value) AS n_missing, n_missing / count(*) AS share
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE split)))
GROUP BY split, column_name
HAVING n_missing > 0
