-- Deliveries whose order, courier and restaurant exist.
SELECT trip.*, vehicle_type, date_sub('minute', order_time, pickup_time) AS prep_minutes
FROM {{ordered_deliveries}} trip
JOIN couriers USING (courier_id)
WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants)
