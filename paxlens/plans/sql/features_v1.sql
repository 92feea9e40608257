WITH $views
SELECT * EXCLUDE (gender) FROM cleaned
