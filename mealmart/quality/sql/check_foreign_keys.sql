WITH pointers AS (
    SELECT parent, unnest(places) AS place
    FROM (VALUES
        ('users', ['customers.customer_id', 'restaurants.owner_user_id', 'couriers.user_id']),
        ('customers', ['addresses.customer_id', 'food_orders.customer_id', 'reviews.customer_id']),
        ('addresses', ['food_orders.address_id']),
        ('restaurants', ['menu_items.restaurant_id', 'food_orders.restaurant_id', 'reviews.restaurant_id']),
        ('menu_items', ['order_items.item_id']),
        ('couriers', ['deliveries.courier_id']),
        ('food_orders', ['order_items.order_id', 'payments.order_id', 'deliveries.order_id', 'reviews.order_id'])
    ) declared (parent, places)
)
SELECT child.table_name, column_name, child.row_key, cell::BIGINT AS missing_id
FROM {{table_cells}} child
JOIN pointers USING (place)
ANTI JOIN {{table_keys}} present ON present.table_name = parent AND present.row_key = cell
