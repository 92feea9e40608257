WITH $views
SELECT feature, rating, $shares, (SELECT avg(satisfied) FROM train) AS overall_share
FROM train UNPIVOT (rating FOR feature IN ($ratings))
GROUP BY feature, rating
