WITH $views
SELECT split, id, is_loyal_customer, is_personal_travel, arrival_delay, satisfied,
    baggage_handling, checkin_service, cleanliness, convenient_time, inflight_entertainment,
    inflight_service, leg_room, onboard_service, online_boarding, seat_comfort, wifi_service,
    is_business_class
FROM neutral
