WITH $views
SELECT split, count(*) AS n_rows,
    count(*) FILTER (arrival IS NULL) AS n_missing,
    count(*) FILTER (arrival IS NULL AND departure = 0) AS n_missing_on_time,
    count(*) FILTER (arrival IS NULL AND departure IS NULL) AS n_missing_both,
    count(*) FILTER (arrival <> floor(arrival)) AS n_fractional
FROM (SELECT *, arrival_delay_in_minutes AS arrival, departure_delay_in_minutes AS departure FROM raw)
GROUP BY split
