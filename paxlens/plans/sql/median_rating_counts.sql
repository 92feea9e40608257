WITH $views
SELECT median_rating, count(*) AS n, count(*) FILTER (satisfied = 1) AS n_satisfied,
    count(*) FILTER (satisfied = 0) AS n_unsatisfied
FROM (SELECT satisfied, list_median([$ratings]) AS median_rating FROM train)
WHERE median_rating IS NOT NULL
GROUP BY median_rating
