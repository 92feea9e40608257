WITH $views
SELECT id, satisfied, (ntile(5) OVER (PARTITION BY satisfied ORDER BY id) - 1)::INT AS fold
FROM train
