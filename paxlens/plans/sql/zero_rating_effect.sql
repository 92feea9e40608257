WITH $views
SELECT feature, count(rating) AS n_rated, count(*) FILTER (rating = 0) AS n_zero,
    avg(satisfied) FILTER (rating = 0) AS satisfied_at_0,
    avg(satisfied) FILTER (rating = 1) AS satisfied_at_1,
    avg(satisfied) FILTER (rating = 3) AS satisfied_at_3,
    avg(satisfied) FILTER (rating IN (0, 3)) AS satisfied_at_3_after
FROM train UNPIVOT INCLUDE NULLS (rating FOR feature IN ($ratings))
GROUP BY feature
