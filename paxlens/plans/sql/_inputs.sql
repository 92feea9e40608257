-- For the versions in `chosen`: every row with the list x of all inputs, and the trees' nodes.
input_names AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS input
    FROM (SELECT [
        'is_loyal_customer', 'is_personal_travel', 'online_boarding', 'wifi_service',
        'is_business_class', 'cabin_rating', 'service_rating', 'arrival_delay', 'convenient_time',
        'seat_comfort', 'inflight_entertainment', 'onboard_service', 'leg_room',
        'baggage_handling', 'checkin_service', 'inflight_service', 'cleanliness', 'age',
        'flight_distance', 'departure_delay', 'online_booking_ease', 'gate_location', 'food_drink',
        'class (Business)', 'class (Eco)', 'class (Eco Plus)'
    ] AS names)
),
inputs AS (
    SELECT *, [
        is_loyal_customer, is_personal_travel, online_boarding, wifi_service,
        is_business_class, cabin_rating, service_rating, arrival_delay, convenient_time,
        seat_comfort, inflight_entertainment, onboard_service, leg_room,
        baggage_handling, checkin_service, inflight_service, cleanliness, age,
        flight_distance, departure_delay, online_booking_ease, gate_location, food_drink,
        if(class = 'Business', 1, 0), if(class = 'Eco', 1, 0), if(class = 'Eco Plus', 1, 0)
    ][1 : CASE model_version WHEN 'v3.0' THEN 7 WHEN 'v2.1' THEN 8 ELSE 26 END] AS x
    FROM (
        SELECT * FROM chosen JOIN cleaned ON model_version < 'v2'
        UNION ALL BY NAME
        SELECT * FROM chosen JOIN compact ON model_version >= 'v2'
    )
),
nodes AS (
    SELECT * FROM (
        SELECT model_version, tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node,
            unnest(nodes, recursive := true)
        FROM model_trees JOIN chosen USING (model_version)
    ) LEFT JOIN input_names USING (feature)
)
