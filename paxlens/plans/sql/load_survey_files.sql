WITH records AS (
    SELECT split_part(file_name, '_', 1) AS split, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM survey_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){24}')
),
good AS MATERIALIZED (
    FROM records
    WHERE f[1] IS NOT NULL
        AND list_bool_and([
            text IS NULL
                OR (regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
            FOR text IN [f[1], f[4]] || f[7:22]
        ])
        AND (f[23] IS NULL OR (
            regexp_full_match(f[23], '-?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f[23] AS DOUBLE))
        ))
)
SELECT split, f[1]::BIGINT AS id, f[2] AS gender, f[3] AS customer_type, f[4]::BIGINT AS age,
    f[5] AS type_of_travel, f[6] AS travel_class, f[7]::BIGINT AS flight_distance,
    f[8]::BIGINT AS inflight_wifi_service, f[9]::BIGINT AS departure_arrival_time_convenient,
    f[10]::BIGINT AS ease_of_online_booking, f[11]::BIGINT AS gate_location,
    f[12]::BIGINT AS food_and_drink, f[13]::BIGINT AS online_boarding,
    f[14]::BIGINT AS seat_comfort, f[15]::BIGINT AS inflight_entertainment,
    f[16]::BIGINT AS on_board_service, f[17]::BIGINT AS leg_room_service,
    f[18]::BIGINT AS baggage_handling, f[19]::BIGINT AS checkin_service,
    f[20]::BIGINT AS inflight_service, f[21]::BIGINT AS cleanliness,
    f[22]::BIGINT AS departure_delay_in_minutes, f[23]::DOUBLE AS arrival_delay_in_minutes,
    f[24] AS satisfaction
FROM good
