-- The grid of each feature in `varied`, at that table's resolution.
grids AS (
    SELECT feature, input, unnest(grid) AS grid_value, generate_subscripts(grid, 1) - 1 AS point
    FROM (
        SELECT *, if(
            len(seen) < resolution, seen,
            [low + (high - low) * i / (resolution - 1) FOR i IN range(resolution)]
        ) AS grid
        FROM (
            SELECT feature, input, resolution, list_sort(list(DISTINCT x[input])) AS seen,
                quantile_cont(x[input], 0.05) AS low, quantile_cont(x[input], 0.95) AS high
            FROM varied JOIN input_names USING (feature) JOIN inputs ON x[input] IS NOT NULL
            WHERE split = 'train'
            GROUP BY feature, input, resolution
        )
    )
),
cells AS (SELECT model_version, x, count(*) AS weight FROM inputs WHERE split = 'train' GROUP BY ALL)
