WITH recent AS (FROM food_orders WHERE order_time >= '2025-05-02'),
dormant_customers AS (FROM customers ANTI JOIN recent USING (customer_id)),
dormant_restaurants AS (FROM restaurants ANTI JOIN recent USING (restaurant_id)),
tried_dishes (id, n) AS (
    SELECT item_id, (SELECT count(DISTINCT order_id) FROM order_items WHERE item_id = t.item_id)
    FROM menu_items t WHERE menu_is_active = 0
),
tried_couriers (id, n) AS (
    SELECT courier_id, (SELECT count(*) FROM deliveries WHERE courier_id = t.courier_id)
    FROM couriers t WHERE is_active = 0
),
tried_addresses (id, n) AS (
    SELECT address_id, (SELECT count(*) FROM food_orders WHERE address_id = t.address_id)
    FROM addresses t SEMI JOIN dormant_customers USING (customer_id)
),
tried_customers (id, n) AS (
    SELECT customer_id,
           (SELECT count(*) FROM food_orders WHERE customer_id = t.customer_id)
         + (SELECT count(DISTINCT review_id) FROM reviews WHERE customer_id = t.customer_id)
         + (SELECT count(*) FROM addresses WHERE customer_id = t.customer_id
                AND address_id NOT IN (SELECT id FROM tried_addresses WHERE n = 0))
    FROM dormant_customers t
),
tried_restaurants (id, n) AS (
    SELECT restaurant_id,
           (SELECT count(*) FROM food_orders WHERE restaurant_id = t.restaurant_id)
         + (SELECT count(DISTINCT review_id) FROM reviews WHERE restaurant_id = t.restaurant_id)
         + (SELECT count(*) FROM menu_items WHERE restaurant_id = t.restaurant_id
                AND item_id NOT IN (SELECT id FROM tried_dishes WHERE n = 0))
    FROM dormant_restaurants t
),
roles (user_id, n) AS (
    SELECT user_id, n FROM couriers LEFT JOIN tried_couriers ON id = courier_id
    UNION ALL SELECT customer_id, n FROM customers LEFT JOIN tried_customers ON id = customer_id
    UNION ALL
    SELECT owner_user_id, n FROM restaurants LEFT JOIN tried_restaurants ON id = restaurant_id
),
tried (table_name, row_id, n) AS (
    SELECT 'menu_items', * FROM tried_dishes
    UNION ALL SELECT 'couriers', * FROM tried_couriers
    UNION ALL SELECT 'addresses', * FROM tried_addresses
    UNION ALL SELECT 'customers', * FROM tried_customers
    UNION ALL SELECT 'restaurants', * FROM tried_restaurants
    UNION ALL
    SELECT 'users', user_id, count(*) FILTER (n IS DISTINCT FROM 0)
    FROM roles SEMI JOIN users USING (user_id) GROUP BY user_id HAVING count(n) > 0
)
SELECT table_name, row_id, if(n > 0, 'blocked', 'deleted') AS outcome, n AS blocking_rows
FROM tried
