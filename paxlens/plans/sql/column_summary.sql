WITH $views,
layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type
    FROM (DESCRIBE SELECT * FROM train)
)
SELECT split, column_name, column_no, data_type, count(*) AS n_rows, count(value) AS n_filled
FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE split)))
JOIN layout USING (column_name)
GROUP BY ALL
