WITH $views
SELECT split, id, feature, rating
FROM cleaned UNPIVOT (rating FOR feature IN ($ratings))
WHERE rating < 0 OR rating > 5
