WITH $views,
shares AS (
    SELECT feature, split, value,
        count(value) FILTER (split = 'train') OVER so_far
            / nullif(count(value) FILTER (split = 'train') OVER whole, 0) AS train_share,
        count(value) FILTER (split = 'test') OVER so_far
            / nullif(count(value) FILTER (split = 'test') OVER whole, 0) AS test_share
    FROM cleaned UNPIVOT INCLUDE NULLS (value FOR feature IN ($numeric))
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature,
    count(value) FILTER (split = 'train') AS n_train, count(value) FILTER (split = 'test') AS n_test,
    avg(value) FILTER (split = 'train') AS mean_train, avg(value) FILTER (split = 'test') AS mean_test,
    max(abs(train_share - test_share)) AS max_gap
FROM shares
GROUP BY feature
