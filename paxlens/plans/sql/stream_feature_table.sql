WITH $feed_views
SELECT delivery_id, id, is_loyal_customer, is_personal_travel,
    if(is_labelled, satisfied, NULL) AS satisfied,
    online_boarding, wifi_service, is_business_class, cabin_rating, service_rating
FROM compact
WHERE split = 'feed'
