WITH $views,
long AS (FROM train UNPIVOT (value FOR feature IN (age, flight_distance))),
spreads AS (
    SELECT feature, count(*) AS size, min(value) AS low, max(value) - low AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        if(span = 0, 1, ceil(greatest(
            log2(size) + 1, least(span * cbrt(size) / nullif(2 * iqr, 0), 2 * sqrt(size))
        )))::INT AS n_bins
    FROM long GROUP BY feature
)
SELECT feature, least((value - low)::HUGEINT * n_bins // nullif(span, 0), n_bins - 1)::INT AS bin,
    n_bins, low + bin * span::DOUBLE / n_bins AS bin_low,
    low + (bin + 1) * span::DOUBLE / n_bins AS bin_high, $shares
FROM long JOIN spreads USING (feature)
GROUP BY feature, bin, n_bins, low, span
