deliveries AS (SELECT DISTINCT * FROM survey_feed),
raw AS (
    SELECT 'train' AS split, * FROM train_raw
    UNION ALL BY NAME
    SELECT 'feed' AS split, * FROM deliveries
),
cleaned AS (
    $cleaning, delivery_id, received_at, submitted_at, satisfaction IS NOT NULL AS is_labelled
    FROM raw
),
$features
