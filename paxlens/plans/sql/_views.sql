raw AS (
    SELECT 'train' AS split, * FROM train_raw
    UNION ALL
    SELECT 'test' AS split, * FROM test_raw
),
cleaned AS ($cleaning FROM raw),
train AS (SELECT * EXCLUDE (split) FROM cleaned WHERE split = 'train'),
$features
