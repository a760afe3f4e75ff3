-- Every value of every table as text, one row per cell; copies of a row count once.
WITH records AS (
    SELECT 'users' AS table_name, user_id::VARCHAR AS row_key, to_json(t) AS record FROM users t
    UNION SELECT 'customers', customer_id::VARCHAR, to_json(t) FROM customers t
    UNION SELECT 'addresses', address_id::VARCHAR, to_json(t) FROM addresses t
    UNION SELECT 'restaurants', restaurant_id::VARCHAR, to_json(t) FROM restaurants t
    UNION SELECT 'menu_items', item_id::VARCHAR, to_json(t) FROM menu_items t
    UNION SELECT 'couriers', courier_id::VARCHAR, to_json(t) FROM couriers t
    UNION SELECT 'food_orders', order_id::VARCHAR, to_json(t) FROM food_orders t
    UNION SELECT 'order_items', order_id || ':' || item_id, to_json(t) FROM order_items t
    UNION SELECT 'payments', payment_id::VARCHAR, to_json(t) FROM payments t
    UNION SELECT 'deliveries', delivery_id::VARCHAR, to_json(t) FROM deliveries t
    UNION SELECT 'reviews', review_id::VARCHAR, to_json(t) FROM reviews t
)
SELECT *, table_name || '.' || column_name AS place
FROM (
    SELECT table_name, row_key, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell
    FROM records
)
