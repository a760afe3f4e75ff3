SELECT *
FROM (
    SELECT 'food_orders', order_id, 'customer_id', food_orders.customer_id, addresses.customer_id
    FROM food_orders JOIN addresses USING (address_id)
    UNION
    SELECT 'reviews', review_id, 'customer_id', reviews.customer_id, food_orders.customer_id
    FROM reviews JOIN food_orders USING (order_id)
    UNION
    SELECT 'reviews', review_id, 'restaurant_id', reviews.restaurant_id, food_orders.restaurant_id
    FROM reviews JOIN food_orders USING (order_id)
) compared (table_name, row_id, column_name, named_id, expected_id)
WHERE named_id <> expected_id
