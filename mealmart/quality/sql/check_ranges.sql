SELECT 'food_orders' AS table_name, 'total' AS column_name, order_id::VARCHAR AS row_key,
       total::DECIMAL(12, 2) AS bad_value
FROM food_orders WHERE total < 0
UNION SELECT 'order_items', 'quantity', order_id || ':' || item_id, quantity FROM order_items WHERE quantity < 1
UNION SELECT 'reviews', 'rating', review_id::VARCHAR, rating FROM reviews WHERE rating < 1 OR rating > 5
