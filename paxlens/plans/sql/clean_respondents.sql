WITH $views
SELECT * FROM cleaned
