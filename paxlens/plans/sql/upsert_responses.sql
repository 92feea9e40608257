WITH winners AS (
    SELECT * EXCLUDE (delivery_id, received_at, submitted_at)
    FROM survey_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, delivery_id DESC
    ) = 1
)
SELECT *, if(id IN (SELECT id FROM train_raw), 'updated', 'inserted') AS origin FROM winners
UNION ALL
SELECT *, 'kept' FROM train_raw WHERE id NOT IN (SELECT id FROM winners)
