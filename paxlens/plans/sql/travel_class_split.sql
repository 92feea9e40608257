WITH $views,
trips AS (
    SELECT *, if(is_personal_travel = 1, 'Personal Travel', 'Business Travel') AS travel_type
    FROM train
)
SELECT 'class' AS group_column, class IS NOT DISTINCT FROM 'Business' AS in_group,
    travel_type AS level, $shares
FROM trips GROUP BY ALL
UNION ALL
SELECT 'travel_type', travel_type = 'Business Travel', class, $shares
FROM trips WHERE class IS NOT NULL GROUP BY ALL
