WITH $views
SELECT split, count(departure_delay_in_minutes + arrival_delay_in_minutes) AS n_pairs,
    nullif(corr(departure_delay_in_minutes, arrival_delay_in_minutes), 'NaN'::DOUBLE) AS correlation
FROM raw
GROUP BY split
