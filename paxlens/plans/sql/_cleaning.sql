SELECT split, id, gender,
        (customer_type IS NOT DISTINCT FROM 'Loyal Customer')::BIGINT AS is_loyal_customer,
        age,
        (type_of_travel IS NOT DISTINCT FROM 'Personal Travel')::BIGINT AS is_personal_travel,
        travel_class AS class, flight_distance,
        inflight_wifi_service AS wifi_service, departure_arrival_time_convenient AS convenient_time,
        ease_of_online_booking AS online_booking_ease, gate_location, food_and_drink AS food_drink,
        online_boarding, seat_comfort, inflight_entertainment, on_board_service AS onboard_service,
        leg_room_service AS leg_room, baggage_handling, checkin_service, inflight_service,
        cleanliness, departure_delay_in_minutes AS departure_delay,
        coalesce(round(arrival_delay_in_minutes)::BIGINT, departure_delay_in_minutes)
            AS arrival_delay,
        (satisfaction IS NOT DISTINCT FROM 'satisfied')::BIGINT AS satisfied
