-- The primary key of every stored row as text, copies included.
SELECT 'users' AS table_name, user_id::VARCHAR AS row_key FROM users
UNION ALL SELECT 'customers', customer_id::VARCHAR FROM customers
UNION ALL SELECT 'addresses', address_id::VARCHAR FROM addresses
UNION ALL SELECT 'restaurants', restaurant_id::VARCHAR FROM restaurants
UNION ALL SELECT 'menu_items', item_id::VARCHAR FROM menu_items
UNION ALL SELECT 'couriers', courier_id::VARCHAR FROM couriers
UNION ALL SELECT 'food_orders', order_id::VARCHAR FROM food_orders
UNION ALL SELECT 'order_items', order_id || ':' || item_id FROM order_items
UNION ALL SELECT 'payments', payment_id::VARCHAR FROM payments
UNION ALL SELECT 'deliveries', delivery_id::VARCHAR FROM deliveries
UNION ALL SELECT 'reviews', review_id::VARCHAR FROM reviews
