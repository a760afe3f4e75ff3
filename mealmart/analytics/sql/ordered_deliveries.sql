-- Deliveries whose order exists.
SELECT trip.*, customer_id, restaurant_id, order_time
FROM {{delivery_outcomes}} trip
JOIN food_orders USING (order_id)
