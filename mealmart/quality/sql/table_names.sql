SELECT unnest([
    'users', 'customers', 'addresses', 'restaurants', 'menu_items', 'couriers',
    'food_orders', 'order_items', 'payments', 'deliveries', 'reviews'
]) AS table_name
