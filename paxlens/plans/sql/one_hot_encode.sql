WITH $views,
long AS (
    SELECT split, id, unnest(texts) AS value, generate_subscripts(texts, 1) AS number
    FROM (
        SELECT *, [gender, is_loyal_customer::VARCHAR, is_personal_travel::VARCHAR, class] AS texts
        FROM cleaned
    )
),
learned AS (
    SELECT number, list_sort(list_distinct(list(value))) AS levels
    FROM (SELECT DISTINCT number, value FROM long WHERE split = 'train') GROUP BY number
),
encoded AS (
    SELECT *, [if(level = value, 1, 0) FOR level IN if(len(levels) = 2, levels[2:], levels)] AS bits
    FROM long JOIN learned USING (number)
)
SELECT split, id, flatten(list(bits ORDER BY number)) AS indicators,
    (count(*) FILTER (NOT list_contains(levels, value)))::INT AS n_unseen
FROM encoded
GROUP BY split, id
