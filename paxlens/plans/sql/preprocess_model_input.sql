WITH $views,
long AS (
    SELECT split, id, unnest(numbers) AS value, generate_subscripts(numbers, 1) AS name
    FROM (SELECT *, [$numeric] AS numbers FROM cleaned)
),
$standardized,
scaled AS (SELECT split, id, list(z ORDER BY name) AS numbers FROM standardized GROUP BY split, id),
with_levels AS (
    SELECT *, (SELECT list_sort(list_distinct(list(class))) FROM train) AS levels FROM cleaned
)
SELECT split, id,
    numbers
        || [if(level = class, 1, 0)::DOUBLE FOR level IN if(len(levels) = 2, levels[2:], levels)]
        || [is_loyal_customer::DOUBLE, is_personal_travel] AS features,
    satisfied
FROM with_levels JOIN scaled USING (split, id)
