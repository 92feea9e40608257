WITH $views,
checked AS (
    SELECT split, id, coalesce(list(name ORDER BY name) FILTER (value IS NULL), []) AS null_columns
    FROM cleaned UNPIVOT INCLUDE NULLS (value FOR name IN ($numeric))
    GROUP BY split, id
)
SELECT split, id, len(null_columns) = 0 AS accepted, null_columns FROM checked
