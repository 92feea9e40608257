standardized AS (
    SELECT *, (value - mean) / if(deviation = 0, 1, deviation) AS z
    FROM long LEFT JOIN (
        SELECT name, avg(value) AS mean, stddev_pop(value) AS deviation
        FROM long WHERE split = 'train' GROUP BY name
    ) USING (name)
)
