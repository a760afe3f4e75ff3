SELECT table_name, column_name, row_key, cell AS bad_value
FROM {{table_cells}}
JOIN (VALUES
    ('users.role', ['customer', 'restaurant_owner', 'courier', 'admin']),
    ('customers.loyalty_status', ['bronze', 'silver', 'gold', 'platinum']),
    ('couriers.vehicle_type', ['bike', 'car', 'scooter']),
    ('food_orders.status', ['placed', 'preparing', 'out_for_delivery', 'delivered', 'cancelled']),
    ('payments.method', ['card', 'wallet', 'cash', 'upi']),
    ('payments.status', ['paid', 'refunded', 'pending']),
    ('deliveries.status', ['assigned', 'picked_up', 'delivered', 'failed'])
) declared (place, allowed) USING (place)
WHERE NOT list_contains(allowed, lower(cell))
