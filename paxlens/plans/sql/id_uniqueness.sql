WITH repeats AS (
    SELECT 'train_raw' AS table_name, id, count(*) AS n FROM train_raw GROUP BY id
    UNION ALL SELECT 'test_raw', id, count(*) FROM test_raw GROUP BY id
    UNION ALL SELECT 'survey_feed', id, count(*) FROM survey_feed GROUP BY id
)
SELECT table_name, sum(n)::BIGINT AS n_rows, sum(if(id IS NULL, n, 0))::BIGINT AS n_null_ids,
    count(id) AS n_ids, max(if(id IS NULL, 0, n)) AS max_repeats, n_ids = n_rows AS is_unique,
    count(*) FILTER (id IN (SELECT id FROM train_raw)) AS n_ids_in_train
FROM repeats
GROUP BY table_name
