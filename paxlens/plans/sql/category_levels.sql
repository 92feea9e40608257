WITH $views,
levels AS (
    SELECT split, column_name, level, count(*) AS n
    FROM raw UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (gender, customer_type, type_of_travel, travel_class, satisfaction)
    )
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM levels AS other
    WHERE other.split <> own.split AND other.column_name = own.column_name
        AND other.level IS NOT DISTINCT FROM own.level
) AS in_both_splits
FROM levels AS own
