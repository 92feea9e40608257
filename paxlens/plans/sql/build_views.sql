WITH $views,
plain AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE split)))
),
derived AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM compact)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE split)))
),
final AS (
    FROM derived WHERE name IN (
        'is_loyal_customer', 'is_personal_travel', 'satisfied', 'online_boarding', 'wifi_service',
        'is_business_class', 'cabin_rating', 'service_rating'
    )
),
entries AS (
    SELECT 'cleaned' AS view, * FROM plain
    UNION ALL SELECT 'features_v1', * FROM plain WHERE name NOT IN ('id', 'gender')
    UNION ALL SELECT 'features_v2', * FROM derived WHERE name NOT IN (
        'id', 'gender', 'age', 'class', 'flight_distance', 'departure_delay', 'food_drink',
        'gate_location', 'online_booking_ease', 'cabin_rating', 'service_rating'
    )
    UNION ALL SELECT 'features_v3', * FROM derived WHERE name = 'arrival_delay'
    UNION ALL SELECT 'features_v3', * FROM final
    UNION ALL SELECT 'features_v4', * FROM final
)
SELECT split || '_' || view AS view_name, name AS column_name, count(*) AS n_rows,
    count(value) AS n_filled, sum(if(name IN ('gender', 'class'), NULL, value)::DOUBLE) AS total
FROM entries
GROUP BY view_name, column_name
