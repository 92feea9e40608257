WITH RECURSIVE $feed_views,
chosen AS (SELECT 'v3.0' AS model_version),
$inputs,
points AS (
    FROM inputs
    WHERE split = 'feed' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, delivery_id DESC
    ) = 1
),
$margins
SELECT id, delivery_id, margin, probability, prediction FROM scored
