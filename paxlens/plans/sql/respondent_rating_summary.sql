WITH $views
SELECT id, list_count(ratings)::INT AS n_ratings, list_avg(ratings) AS mean_rating,
    list_median(ratings) AS median_rating
FROM (SELECT id, [$ratings] AS ratings FROM train)
