WITH $views
SELECT split, id, is_loyal_customer, is_personal_travel, arrival_delay, satisfied,
    online_boarding, wifi_service, is_business_class, cabin_rating, service_rating
FROM compact
