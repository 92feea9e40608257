wifi_service, convenient_time, online_booking_ease, gate_location, food_drink, online_boarding,
seat_comfort, inflight_entertainment, onboard_service, leg_room, baggage_handling,
checkin_service, inflight_service, cleanliness
