age, flight_distance, departure_delay, arrival_delay, $ratings
