WITH $feed_views
SELECT coalesce(submitted_at, received_at)::DATE AS survey_day, is_personal_travel, count(*) AS n,
    count(*) FILTER (is_labelled) AS n_labelled, count(*) FILTER (satisfied = 1) AS n_satisfied,
    avg(satisfied) FILTER (is_labelled) AS satisfied_share
FROM cleaned
WHERE split = 'feed'
GROUP BY ALL
