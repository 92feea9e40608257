WITH $views,
long AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned)
    UNPIVOT (level FOR feature IN (gender, is_loyal_customer, is_personal_travel, class))
)
SELECT feature, level, count(*) AS n
FROM long
GROUP BY feature, level
HAVING bool_and(split = 'test')
