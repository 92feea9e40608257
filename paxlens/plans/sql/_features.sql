neutral AS (
    SELECT * REPLACE (
            if(baggage_handling = 0, 3, baggage_handling) AS baggage_handling,
            if(checkin_service = 0, 3, checkin_service) AS checkin_service,
            if(cleanliness = 0, 3, cleanliness) AS cleanliness,
            if(convenient_time = 0, 3, convenient_time) AS convenient_time,
            if(inflight_entertainment = 0, 3, inflight_entertainment) AS inflight_entertainment,
            if(inflight_service = 0, 3, inflight_service) AS inflight_service,
            if(leg_room = 0, 3, leg_room) AS leg_room,
            if(onboard_service = 0, 3, onboard_service) AS onboard_service,
            if(online_boarding = 0, 3, online_boarding) AS online_boarding,
            if(seat_comfort = 0, 3, seat_comfort) AS seat_comfort,
            if(wifi_service = 0, 3, wifi_service) AS wifi_service
        ),
        (class IS NOT DISTINCT FROM 'Business')::BIGINT AS is_business_class
    FROM cleaned
),
compact AS (
    SELECT *,
        list_avg([seat_comfort, inflight_entertainment, leg_room, cleanliness]) AS cabin_rating,
        list_avg([baggage_handling, inflight_service, checkin_service, onboard_service])
            AS service_rating
    FROM neutral
)
